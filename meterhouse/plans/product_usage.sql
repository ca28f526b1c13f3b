-- Distinct billable products per known organization and row of the caller's "periods".
-- uses: metered_versions
SELECT period, organization_id, count(DISTINCT product_id) AS usage
FROM metered_versions
WHERE billable AND organization_id IN (SELECT id FROM organizations)
GROUP BY ALL
