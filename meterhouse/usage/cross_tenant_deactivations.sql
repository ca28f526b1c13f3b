-- uses: billing_months, non_demo_versions
WITH dated AS (SELECT * FROM non_demo_versions, billing_months WHERE organization_id IS NOT NULL),
holds AS (
    SELECT DISTINCT period, organization_id, product_id FROM dated
    WHERE created_at <= hi AND coalesce(inactive_at > lo, true)
),
drops AS (SELECT * FROM dated WHERE inactive_at BETWEEN lo AND hi)
SELECT
    period AS month, holds.organization_id, product_id,
    count(DISTINCT drops.organization_id) AS dropping_organizations, min(inactive_at) AS first_dropped_at
FROM holds
JOIN drops USING (period, product_id)
GROUP BY ALL
HAVING bool_and(drops.organization_id <> holds.organization_id)
