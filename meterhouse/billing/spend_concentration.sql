-- uses: billing_entity_ad_daily
WITH quarters AS (
    SELECT date_trunc('quarter', report_date_day)::DATE AS quarter_start, billing_entity_id, sum(cost__sum) AS cost
    FROM billing_entity_ad_daily
    GROUP BY ALL
    HAVING cost > 0
),
ranked AS (
    SELECT
        *, row_number() OVER costliest AS cost_rank,
        (sum(cost) OVER costliest)::DOUBLE / (sum(cost) OVER (PARTITION BY quarter_start))::DOUBLE AS cumulative_share
    FROM quarters
    WINDOW costliest AS (PARTITION BY quarter_start ORDER BY cost DESC, billing_entity_id)
)
SELECT r.*, p.cost_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.billing_entity_id = r.billing_entity_id AND p.quarter_start + INTERVAL 3 MONTH = r.quarter_start
