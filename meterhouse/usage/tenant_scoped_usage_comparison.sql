-- uses: product_usage_in_month, isolated_usage as alone
SELECT
    month, organization_id,
    coalesce(asin_count, 0) AS reported_usage, coalesce(usage, 0) AS isolated_usage,
    isolated_usage - reported_usage AS difference
FROM product_usage_in_month
FULL JOIN alone USING (month, organization_id)
WHERE asin_count > 0 OR usage > 0
