-- uses: non_demo_versions
WITH catalogs AS (
    SELECT organization_id, product_id, count(*) OVER (PARTITION BY organization_id) AS size
    FROM (SELECT DISTINCT organization_id, product_id FROM non_demo_versions WHERE product_id IS NOT NULL)
    QUALIFY size >= 10
)
SELECT
    a.organization_id AS organization_a, b.organization_id AS organization_b, count(*) AS shared_products,
    count(*) / (any_value(a.size + b.size) - count(*)) AS similarity
FROM catalogs a
JOIN catalogs b ON a.product_id = b.product_id AND a.organization_id < b.organization_id
GROUP BY ALL
HAVING similarity >= 0.5
