-- uses: product_usage_in_month, billing_entity_ad_daily
WITH entries AS (
    SELECT coalesce(agency_id, id) AS billing_entity_id, month, asin_count, asin_count - asin_cap AS excess
    FROM product_usage_in_month
    JOIN organizations ON id = organization_id
    WHERE asin_count > 0
    UNION ALL BY NAME
    SELECT
        billing_entity_id, date_trunc('month', report_date_day)::DATE AS month, attributed_sales_14_day__sum, cost__sum
    FROM billing_entity_ad_daily
)
SELECT
    billing_entity_id, month, name AS billing_entity_name,
    count(asin_count) AS metered_organizations,
    coalesce(sum(asin_count), 0)::BIGINT AS asin_usage,
    coalesce(sum(excess) FILTER (excess > 0), 0)::BIGINT AS asin_overage,
    coalesce(sum(attributed_sales_14_day__sum), 0) AS sales,
    coalesce(sum(cost__sum), 0) AS cost
FROM entries
JOIN organizations ON id = billing_entity_id
GROUP BY ALL
