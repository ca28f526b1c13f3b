-- uses: billing_months as periods, product_usage
SELECT period AS month, organization_id, usage AS asin_count FROM product_usage
