-- uses: agency_paths
WITH closed AS (SELECT id FROM organizations WHERE NOT enabled AND locked = 1),
tenants AS (FROM closed EXCEPT SELECT ancestor FROM agency_paths WHERE member NOT IN (FROM closed)),
lists AS (SELECT id FROM segments WHERE organization_id IN (FROM tenants)),
connections AS (SELECT id FROM account_integrations WHERE organization_id IN (FROM tenants)),
profiles AS (
    SELECT profile_id
    FROM integration_profiles
    GROUP BY profile_id
    HAVING bool_and(coalesce(account_integration_id IN (FROM connections), false))
),
marked(table_name, id, archived) AS (
    SELECT 'organizations', id, id IN (FROM tenants) FROM organizations
    UNION ALL SELECT 'permission_grants', holder_id, holder_type = 'organization' AND holder_id IN (FROM tenants)
        FROM permission_grants
    UNION ALL SELECT 'segments', id, id IN (FROM lists) FROM segments
    UNION ALL SELECT 'segment_versions', version_id, segment_id IN (FROM lists) FROM segment_versions
    UNION ALL SELECT 'account_integrations', id, id IN (FROM connections) FROM account_integrations
    UNION ALL SELECT 'integration_profiles', account_integration_id, account_integration_id IN (FROM connections)
        FROM integration_profiles
    UNION ALL SELECT 'ad_profiles', id, id IN (FROM profiles) FROM ad_profiles
    UNION ALL SELECT 'campaigns', id, profile_id IN (FROM profiles) FROM campaigns
    UNION ALL SELECT 'campaign_facts', campaign_id, profile_id IN (FROM profiles)
        FROM campaign_facts LEFT JOIN campaigns ON id = campaign_id
    UNION ALL SELECT 'keyword_subscriptions', organization_id, organization_id IN (FROM tenants)
        FROM keyword_subscriptions
    UNION ALL SELECT 'org_resources', organization_id, organization_id IN (FROM tenants) FROM org_resources
),
names(table_name) AS (
    VALUES ('organizations'), ('permission_grants'), ('segments'), ('segment_versions'), ('account_integrations'),
        ('integration_profiles'), ('ad_profiles'), ('campaigns'), ('campaign_facts'), ('keyword_subscriptions'),
        ('org_resources')
)
SELECT names.table_name, side, count(marked.table_name) AS row_count, coalesce(sum(id), 0)::DECIMAL(38) AS id_checksum
FROM names
CROSS JOIN (VALUES ('kept'), ('archived')) AS sides(side)
LEFT JOIN marked ON marked.table_name = names.table_name AND side = if(archived, 'archived', 'kept')
GROUP BY ALL
