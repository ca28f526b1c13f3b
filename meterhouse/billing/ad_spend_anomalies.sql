-- uses: billing_entity_ad_daily
WITH judged AS (
    SELECT
        billing_entity_id, d.report_date_day, d.cost__sum AS cost,
        list(e.cost__sum ORDER BY e.cost__sum)[(count(*) + 1) // 2] AS median_cost, count(*)::INT AS history_days
    FROM billing_entity_ad_daily d
    JOIN billing_entity_ad_daily e USING (billing_entity_id)
    WHERE d.report_date_day - e.report_date_day BETWEEN 1 AND 28 AND e.cost__sum IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN cost > 3 * median_cost THEN 'spike' WHEN 3 * cost < median_cost THEN 'drop' END AS direction
FROM judged
WHERE history_days >= 14 AND median_cost > 0 AND direction IS NOT NULL
