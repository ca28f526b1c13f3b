-- uses: non_demo_versions
WITH lasting AS (
    SELECT *, coalesce(inactive_at, 'infinity') AS ends
    FROM non_demo_versions
    WHERE organization_id IS NOT NULL AND product_id IS NOT NULL AND ends > created_at
),
starts AS (
    SELECT DISTINCT organization_id, product_id, created_at AS spell_start
    FROM lasting v
    WHERE NOT EXISTS (
        FROM lasting e
        WHERE e.organization_id = v.organization_id AND e.product_id = v.product_id
          AND e.created_at < v.created_at AND e.ends >= v.created_at
    )
)
SELECT
    v.organization_id, v.product_id, spell_start,
    nullif(max(ends), 'infinity') AS spell_end, count(DISTINCT segment_id) AS segment_count
FROM lasting v
ASOF JOIN starts s
  ON s.organization_id = v.organization_id AND s.product_id = v.product_id AND v.created_at >= spell_start
GROUP BY ALL
