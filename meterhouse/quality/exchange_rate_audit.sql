WITH spend AS (
    SELECT
        report_date, currency_code_id,
        count(*) AS fact_rows, count(DISTINCT campaign_id) AS campaigns, sum(cost) AS local_cost
    FROM campaign_facts
    WHERE report_date IS NOT NULL AND currency_code_id IS NOT NULL
    GROUP BY ALL
),
quoted AS (
    SELECT rate_date AS report_date, from_currency_id AS currency_code_id, list(coalesce(rate::VARCHAR, '')) AS rates
    FROM currency_conversions
    WHERE to_currency_id = 'USD'
    GROUP BY ALL
)
SELECT
    report_date, currency_code_id,
    CASE
        WHEN rates IS NULL THEN 'missing'
        WHEN rates = [''] THEN 'null_rate'
        WHEN list_unique(rates) > 1 THEN 'conflicting'
        WHEN len(rates) > 1 THEN 'repeated'
    END AS problem,
    coalesce(len(rates), 0) AS rate_rows, fact_rows, campaigns, local_cost
FROM spend
LEFT JOIN quoted USING (report_date, currency_code_id)
WHERE problem IS NOT NULL
