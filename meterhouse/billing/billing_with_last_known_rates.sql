-- uses: billing_entity_campaigns
WITH quotes AS (
    SELECT from_currency_id, rate_date, min(rate) AS rate
    FROM currency_conversions
    WHERE to_currency_id = 'USD' AND from_currency_id <> 'USD' AND rate IS NOT NULL AND rate_date IS NOT NULL
    GROUP BY ALL
),
rated AS (
    SELECT f.*, rate_date, (CASE WHEN currency_code_id = 'USD' THEN 1 ELSE rate END)::DECIMAL(20, 8) AS rate
    FROM campaign_facts f
    ASOF LEFT JOIN quotes ON from_currency_id = currency_code_id AND report_date >= rate_date
    WHERE report_date BETWEEN DATE '2023-01-01' AND DATE '2024-03-31'
)
SELECT
    billing_entity_id, date_trunc('month', report_date)::DATE AS month, count(*) AS fact_rows,
    count(*) FILTER (rate_date < report_date) AS carried_rows, count(*) FILTER (rate IS NULL) AS unconverted_rows,
    sum(combined_attributed_sales_14_day * rate) AS sales, sum(cost * rate) AS cost
FROM rated
JOIN billing_entity_campaigns USING (campaign_id)
GROUP BY ALL
