-- uses: billing_months as periods, non_demo_versions, metered_versions
SELECT DISTINCT period, problem, organization_id, segment_id, version_id, product_id, created_at, inactive_at
FROM (
    SELECT *, 'removed_without_product' AS problem
    FROM non_demo_versions
    JOIN periods ON inactive_at BETWEEN lo AND hi
    WHERE product_id IS NULL
    UNION ALL BY NAME
    SELECT *, 'baseline_without_id' AS problem FROM metered_versions WHERE oldest_migrated AND version_id IS NULL
)
