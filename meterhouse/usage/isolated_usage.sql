-- uses: isolated_months as periods, product_usage
SELECT period AS month, organization_id, usage FROM product_usage
