-- The deliveries that another delivery of the same campaign, ad group and day supersedes.
SELECT
    *,
    row_number() OVER (
        PARTITION BY campaign_id, ad_group_id, report_date
        ORDER BY loaded_at DESC, combined_attributed_sales_14_day DESC NULLS LAST, cost DESC NULLS LAST,
            currency_code_id DESC NULLS LAST
    ) AS place
FROM main.campaign_facts
WHERE campaign_id IS NOT NULL AND ad_group_id IS NOT NULL AND report_date IS NOT NULL
QUALIFY place > 1
