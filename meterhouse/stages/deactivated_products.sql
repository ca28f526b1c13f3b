-- uses: billing_months, non_demo_versions
SELECT DISTINCT period, product_id FROM non_demo_versions JOIN billing_months ON inactive_at BETWEEN lo AND hi
