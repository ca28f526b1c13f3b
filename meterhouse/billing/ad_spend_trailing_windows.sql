-- uses: billing_entity_ad_daily
WITH spans AS (
    SELECT
        billing_entity_id, d.report_date_day,
        coalesce(sum(e.cost__sum) FILTER (e.report_date_day > d.report_date_day - 7), 0) AS cost_7d,
        coalesce(sum(e.cost__sum) FILTER (e.report_date_day > d.report_date_day - 30), 0) AS cost_30d,
        coalesce(sum(e.attributed_sales_14_day__sum) FILTER (e.report_date_day > d.report_date_day - 30), 0)
            AS sales_30d,
        coalesce(sum(e.cost__sum) FILTER (month(e.report_date_day) = month(d.report_date_day)), 0) AS cost_month_to_date
    FROM billing_entity_ad_daily d
    JOIN billing_entity_ad_daily e USING (billing_entity_id)
    WHERE d.report_date_day - e.report_date_day BETWEEN 0 AND 30
    GROUP BY ALL
)
SELECT *, CASE WHEN cost_30d > 0 THEN sales_30d::DOUBLE / cost_30d::DOUBLE END AS return_30d FROM spans
