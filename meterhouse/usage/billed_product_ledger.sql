-- uses: billable_products_monthly
SELECT organization_id, product_id, min(month) AS first_month, max(month) AS last_month, count(*)::INT AS months_billed
FROM billable_products_monthly
GROUP BY ALL
