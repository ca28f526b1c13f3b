WITH counted AS (SELECT *, count(*) AS copies FROM segment_versions GROUP BY ALL),
checked AS (
    SELECT
        *,
        version_id IS NULL OR segment_id IS NULL OR product_id IS NULL OR created_at IS NULL AS missing_value,
        segment_id IS NOT NULL AND segment_id NOT IN (SELECT id FROM segments) AS unknown_segment,
        inactive_at <= created_at AS empty_lifetime,
        paused_at < created_at OR paused_at > inactive_at AS pause_outside_lifetime,
        copies > 1 AS repeated_row,
        count(version_id) OVER (PARTITION BY version_id) > 1 AS reused_version_id
    FROM counted
)
SELECT version_id, segment_id, product_id, created_at, inactive_at, paused_at, problem, copies
FROM checked
UNPIVOT (found FOR problem IN (
    missing_value, unknown_segment, empty_lifetime, pause_outside_lifetime, repeated_row, reused_version_id
))
WHERE found
