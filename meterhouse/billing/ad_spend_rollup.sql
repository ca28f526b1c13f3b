-- uses: marketplace_days
SELECT
    ['month_country', 'month', 'country', 'total'][grouping(month, country_code) + 1] AS grouping_level,
    month, country_code, count(DISTINCT campaign_id) AS campaigns,
    sum(attributed_sales_14_day__sum) AS sales, sum(cost__sum) AS cost,
    CASE WHEN cost > 0 THEN sales::DOUBLE / cost::DOUBLE END AS return_on_spend
FROM marketplace_days
GROUP BY CUBE (month, country_code)
HAVING count(*) > 0
