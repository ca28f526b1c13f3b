-- uses: campaign_day_totals
SELECT
    campaign_id, date_trunc('month', report_date_day)::DATE AS month,
    sum(attributed_sales_14_day__sum) AS sales, sum(cost__sum) AS cost
FROM campaign_day_totals
GROUP BY ALL
