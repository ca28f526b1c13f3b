-- uses: billing_months as periods, metered_versions
SELECT
    period AS month, organization_id,
    count(*) AS live_rows,
    count(*) FILTER (not_deactivated IS NOT TRUE) AS deactivated_rows,
    count(*) FILTER (not_deactivated AND not_baseline IS NOT TRUE) AS baseline_rows,
    count(*) FILTER (not_deactivated AND not_baseline AND not_paused IS NOT TRUE) AS paused_rows,
    count(*) FILTER (billable) AS billable_rows,
    count(DISTINCT product_id) FILTER (billable) AS billable_products
FROM metered_versions
WHERE organization_id IN (SELECT id FROM organizations)
GROUP BY ALL
