-- uses: non_demo_versions, organization_payers, billing_months
SELECT billing_entity_id, period AS month, count(DISTINCT product_id) AS approx_products
FROM non_demo_versions
JOIN organization_payers USING (organization_id)
JOIN billing_months ON created_at <= hi AND coalesce(inactive_at > lo, true)
GROUP BY CUBE (billing_entity_id, period)
HAVING approx_products > 0
