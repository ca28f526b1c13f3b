SELECT
    campaign_id, ad_group_id, report_date, currency_code_id, combined_attributed_sales_14_day, cost, loaded_at,
    min(loaded_at) OVER deliveries AS first_loaded_at
FROM campaign_facts
WHERE campaign_id IS NOT NULL AND ad_group_id IS NOT NULL AND report_date IS NOT NULL
WINDOW deliveries AS (PARTITION BY campaign_id, ad_group_id, report_date)
QUALIFY 1 = row_number() OVER (
    deliveries ORDER BY loaded_at DESC, combined_attributed_sales_14_day DESC NULLS LAST, cost DESC NULLS LAST,
        currency_code_id DESC NULLS LAST
)
