-- uses: rated_facts
SELECT campaign_id, report_date AS report_date_day, sum(sales) AS attributed_sales_14_day__sum, sum(cost) AS cost__sum
FROM rated_facts
WHERE report_date BETWEEN DATE '2023-01-01' AND DATE '2024-03-31'
GROUP BY ALL
