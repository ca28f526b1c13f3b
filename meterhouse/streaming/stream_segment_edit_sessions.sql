-- uses: non_demo_versions
WITH edits AS (
    SELECT *, lag(created_at) OVER (PARTITION BY organization_id ORDER BY created_at) AS previous_at
    FROM non_demo_versions
    WHERE organization_id IS NOT NULL AND created_at IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (created_at > previous_at + INTERVAL 30 MINUTE)
            OVER (PARTITION BY organization_id ORDER BY created_at) AS session
    FROM edits
)
SELECT
    organization_id, min(created_at) AS first_at, max(created_at) AS last_at,
    count(*) AS version_rows, count(DISTINCT segment_id) AS segment_count
FROM numbered
GROUP BY organization_id, session
