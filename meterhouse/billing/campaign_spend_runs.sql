WITH days AS (
    SELECT *, report_date - lag(report_date) OVER (PARTITION BY campaign_id ORDER BY report_date) - 1 AS gap
    FROM (SELECT DISTINCT campaign_id, report_date FROM campaign_facts WHERE cost > 0)
    WHERE campaign_id IS NOT NULL AND report_date IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (gap > 0) OVER (PARTITION BY campaign_id ORDER BY report_date) AS run FROM days)
SELECT
    campaign_id, min(report_date) AS run_start, max(report_date) AS run_end,
    count(*)::INT AS run_days, nullif(max(gap), 0)::INT AS gap_days
FROM numbered
GROUP BY campaign_id, run
