-- uses: non_demo_versions
WITH versions AS (
    SELECT migrated, segment_id, version_id, created_at, min(inactive_at) AS ended_at
    FROM non_demo_versions
    WHERE version_id IS NOT NULL AND created_at < TIMESTAMP '2024-04-01'
    GROUP BY ALL
),
aged AS (
    SELECT
        migrated, ended_at < TIMESTAMP '2024-04-01' AS was_removed,
        (date_diff('microsecond', created_at, least(ended_at, TIMESTAMP '2024-04-01')) // 86400000000)::INT AS age_days
    FROM versions
    WHERE ended_at IS NULL OR ended_at >= created_at
),
removals AS (SELECT migrated, age_days, count(*) AS removed FROM aged WHERE was_removed GROUP BY ALL),
risks AS (
    SELECT
        migrated, age_days,
        (SELECT count(*) FROM aged a WHERE a.migrated = r.migrated AND a.age_days >= r.age_days) AS at_risk, removed
    FROM removals r
)
SELECT *, product(1 - removed / at_risk) OVER (PARTITION BY migrated ORDER BY age_days) AS survival FROM risks
