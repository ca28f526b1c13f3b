-- uses: report_days as periods, product_usage
WITH breaches AS (
    SELECT *, period - (row_number() OVER (PARTITION BY organization_id ORDER BY period))::INT AS episode
    FROM product_usage
    JOIN organizations ON id = organization_id
    WHERE usage > asin_cap
)
SELECT
    organization_id, min(period) AS first_day, max(period) AS last_day, count(*)::INT AS days_over,
    max(usage) AS peak_usage, sum(usage - asin_cap)::BIGINT AS excess_product_days,
    max(period) = DATE '2024-03-31' AS ongoing
FROM breaches
GROUP BY organization_id, episode
