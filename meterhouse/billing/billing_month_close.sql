-- uses: rated_facts, billing_entity_campaigns, billing_months
WITH days AS (
    SELECT billing_entity_id, period AS closed, report_date, sum(sales) AS sales, sum(cost) AS cost
    FROM rated_facts
    JOIN billing_entity_campaigns USING (campaign_id)
    JOIN billing_months
      ON report_date BETWEEN DATE '2023-01-01' AND last_day(period) AND loaded_at < last_day(period) + 15
    GROUP BY ALL
),
shown AS (SELECT * FROM days WHERE sales > 0 OR cost > 0),
entries(billing_entity_id, posting_month, report_date, sales, cost) AS (
    SELECT * FROM shown
    UNION ALL SELECT billing_entity_id, last_day(closed) + 1, report_date, -sales, -cost FROM shown
)
SELECT
    billing_entity_id, posting_month, date_trunc('month', report_date)::DATE AS service_month,
    if(posting_month = date_trunc('month', report_date), 'charge', 'adjustment') AS entry_type,
    coalesce(sum(sales), 0) AS sales, coalesce(sum(cost), 0) AS cost
FROM entries
WHERE posting_month <= DATE '2024-03-01'
GROUP BY ALL
HAVING sum(entries.sales) != 0 OR sum(entries.cost) != 0
