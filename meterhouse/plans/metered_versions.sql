-- One row per live version and row of the caller's "periods", with the outcome of each metering test.
-- In an isolated period every organization is a world of its own.
-- uses: non_demo_versions
WITH dated AS (
    SELECT *, CASE WHEN isolated THEN organization_id ELSE 0 END AS world
    FROM non_demo_versions
    JOIN periods ON (created_at <= hi AND coalesce(inactive_at > lo, true)) OR inactive_at BETWEEN lo AND hi
),
removed AS (SELECT * FROM dated WHERE inactive_at BETWEEN lo AND hi),
live AS (
    SELECT *, migrated AND created_at = min(created_at) OVER (PARTITION BY period, segment_id) AS oldest_migrated
    FROM dated
    WHERE created_at <= hi AND coalesce(inactive_at > lo, true)
),
tested AS (
    SELECT
        *,
        product_id NOT IN (
            SELECT product_id FROM removed r WHERE r.period = l.period AND r.world = l.world
        ) AS not_deactivated,
        version_id NOT IN (
            SELECT version_id FROM live b WHERE b.oldest_migrated AND b.period = l.period AND b.world = l.world
        ) AS not_baseline
    FROM live l
),
marked AS (SELECT *, not_baseline AND paused_at < lo AND coalesce(inactive_at > hi, true) AS is_paused FROM tested),
judged AS (
    SELECT
        *,
        product_id NOT IN (
            SELECT product_id FROM marked p WHERE p.is_paused AND p.period = m.period AND p.world = m.world
        ) OR segment_id NOT IN (
            SELECT segment_id FROM marked p WHERE p.is_paused AND p.period = m.period AND p.world = m.world
        ) AS not_paused
    FROM marked m
)
SELECT *, coalesce(not_deactivated AND not_baseline AND not_paused, false) AS billable FROM judged
