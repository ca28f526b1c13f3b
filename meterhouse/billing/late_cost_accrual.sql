-- uses: rated_facts
WITH known AS (
    SELECT
        report_date, (DATE '2024-03-31' - report_date)::INT AS age_days, loaded_at::DATE - report_date AS waited, cost
    FROM rated_facts
    WHERE report_date BETWEEN DATE '2023-01-01' AND DATE '2024-03-31' AND loaded_at < TIMESTAMP '2024-04-01'
),
settled AS (SELECT waited, sum(cost) AS cost FROM known WHERE age_days >= 120 GROUP BY ALL),
recent AS (SELECT report_date, age_days, sum(cost) AS cost_so_far FROM known WHERE age_days < 120 GROUP BY ALL),
shares AS (
    SELECT
        report_date, age_days, cost_so_far,
        CASE WHEN sum(cost) > 0 THEN coalesce(sum(cost) FILTER (waited <= age_days), 0) / sum(cost) END AS arrived_share
    FROM recent
    LEFT JOIN settled ON true
    GROUP BY report_date, age_days, cost_so_far
)
SELECT *, CASE WHEN arrived_share > 0 THEN cost_so_far * (1 / arrived_share - 1) END AS cost_to_come FROM shares
