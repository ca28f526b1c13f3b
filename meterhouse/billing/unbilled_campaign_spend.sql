-- uses: campaign_month_totals, billing_entity_campaigns, active_profile_links
SELECT
    campaign_id, month,
    CASE
        WHEN c.id IS NULL THEN 'unknown_campaign'
        WHEN profile_id IN (
            SELECT profile_id FROM active_profile_links JOIN organizations ON id = organization_id
        ) THEN 'unknown_agency'
        WHEN profile_id IN (SELECT profile_id FROM active_profile_links) THEN 'unknown_organization'
        WHEN profile_id IN (SELECT profile_id FROM integration_profiles) THEN 'no_active_link'
        ELSE 'no_link'
    END AS reason,
    sales, cost
FROM campaign_month_totals
ANTI JOIN billing_entity_campaigns USING (campaign_id)
LEFT JOIN campaigns c ON c.id = campaign_id
