-- uses: billable_products_monthly
SELECT month, organization_id, count(*) AS asin_count FROM billable_products_monthly GROUP BY ALL
