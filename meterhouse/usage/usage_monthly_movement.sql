-- uses: billable_products_monthly
WITH now AS (
    SELECT month, organization_id, product_id, min(month) OVER (PARTITION BY organization_id, product_id) AS debut
    FROM billable_products_monthly
),
earlier AS (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM now)
SELECT
    month, organization_id,
    count(earlier.debut) AS opening,
    count(*) FILTER (now.debut = month) AS added,
    count(*) FILTER (now.debut < month AND earlier.debut IS NULL) AS returned,
    count(*) FILTER (now.debut = earlier.debut) AS kept,
    count(*) FILTER (now.debut IS NULL) AS dropped,
    count(now.debut) AS closing
FROM now
FULL JOIN earlier USING (month, organization_id, product_id)
WHERE month BETWEEN DATE '2023-02-01' AND DATE '2024-03-01'
GROUP BY ALL
