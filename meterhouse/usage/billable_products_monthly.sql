-- uses: billing_months as periods, metered_versions
SELECT
    period AS month, organization_id, product_id,
    count(DISTINCT segment_id) AS segment_count, min(created_at) AS first_created_at
FROM metered_versions
WHERE billable AND product_id IS NOT NULL AND organization_id IN (SELECT id FROM organizations)
GROUP BY ALL
