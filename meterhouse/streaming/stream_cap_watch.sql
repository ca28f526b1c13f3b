-- uses: non_demo_versions
WITH stopped AS (SELECT * FROM segment_versions WHERE coalesce(inactive_at, paused_at) IS NOT NULL)
SELECT organization_id, asin_cap, count(DISTINCT product_id) AS running_products, running_products - asin_cap AS over_by
FROM non_demo_versions
ANTI JOIN stopped USING (version_id, segment_id, product_id)
JOIN organizations ON id = organization_id
WHERE version_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY organization_id, asin_cap
HAVING running_products > asin_cap
