-- uses: agency_paths
WITH ends AS (
    SELECT
        *,
        CASE
            WHEN next_up IS NULL OR next_up = ancestor THEN 'ok'
            WHEN next_up IN (SELECT id FROM organizations) THEN 'cycle'
            ELSE 'dangling'
        END AS status
    FROM agency_paths
    QUALIFY steps = max(steps) OVER (PARTITION BY member)
)
SELECT
    member AS organization_id, status, if(status = 'ok', ancestor, NULL) AS root_id,
    if(status = 'ok', steps, NULL) AS hops, status = 'ok' AND steps > 1 AS billed_below_root
FROM ends
