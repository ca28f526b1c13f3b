SELECT
    campaign_id, ad_group_id, report_date, currency_code_id, count(*) AS rate_rows,
    sum(combined_attributed_sales_14_day::DECIMAL(30, 2) * rate) AS sales, sum(cost::DECIMAL(30, 2) * rate) AS cost
FROM (SELECT *, row_number() OVER () AS fact FROM campaign_facts)
JOIN currency_conversions ON rate_date = report_date AND from_currency_id = currency_code_id AND to_currency_id = 'USD'
WHERE report_date BETWEEN DATE '2023-01-01' AND DATE '2024-03-31'
GROUP BY fact, campaign_id, ad_group_id, report_date, currency_code_id
