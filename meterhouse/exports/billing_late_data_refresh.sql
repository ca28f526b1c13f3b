-- uses: billing_before_cutoff as earlier, billing_entity_ad_daily as later
SELECT
    billing_entity_id, report_date_day,
    CASE
        WHEN earlier.billing_entity_id IS NULL THEN 'added'
        WHEN later.billing_entity_id IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_type,
    earlier.attributed_sales_14_day__sum AS old_sales, later.attributed_sales_14_day__sum AS new_sales,
    earlier.cost__sum AS old_cost, later.cost__sum AS new_cost
FROM earlier
FULL JOIN later USING (billing_entity_id, report_date_day)
WHERE old_sales IS DISTINCT FROM new_sales OR old_cost IS DISTINCT FROM new_cost
