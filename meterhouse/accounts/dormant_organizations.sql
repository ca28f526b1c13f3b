-- uses: non_demo_versions, active_profile_links
WITH activity(organization_id, kind, day) AS (
    SELECT organization_id, 'product', created_at::DATE FROM non_demo_versions
    UNION ALL SELECT organization_id, 'spend', report_date
        FROM campaign_facts JOIN campaigns ON id = campaign_id JOIN active_profile_links USING (profile_id)
        WHERE cost > 0
    UNION ALL SELECT organization_id, 'update', updated_at::DATE FROM account_integrations
    UNION ALL SELECT organization_id, 'update', updated_date::DATE FROM keyword_subscriptions
    UNION ALL SELECT organization_id, 'update', updated_at::DATE FROM org_resources
)
SELECT
    o.id AS organization_id,
    max(day) FILTER (kind = 'product') AS last_product_day,
    max(day) FILTER (kind = 'spend') AS last_spend_day,
    max(day) FILTER (kind = 'update') AS last_update_day,
    (DATE '2024-03-31' - max(day))::INT AS idle_days
FROM organizations o
LEFT JOIN activity a ON a.organization_id = o.id AND day <= DATE '2024-03-31'
WHERE o.enabled AND o.locked = 0
GROUP BY o.id
HAVING coalesce(idle_days >= 90, true)
