-- uses: billing_days as periods, product_usage
SELECT period::TIMESTAMP AS day, organization_id, usage AS asin_usage FROM product_usage
