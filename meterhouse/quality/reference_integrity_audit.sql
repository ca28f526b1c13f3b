WITH foreign_keys(table_name, column_name, target, ids) AS (
    SELECT 'organizations', 'agency_id', 'organizations', list(agency_id) FROM organizations
    UNION ALL SELECT 'segments', 'organization_id', 'organizations', list(organization_id) FROM segments
    UNION ALL SELECT 'segment_versions', 'segment_id', 'segments', list(segment_id) FROM segment_versions
    UNION ALL SELECT 'account_integrations', 'organization_id', 'organizations', list(organization_id)
        FROM account_integrations
    UNION ALL SELECT 'integration_profiles', 'account_integration_id', 'integrations', list(account_integration_id)
        FROM integration_profiles
    UNION ALL SELECT 'integration_profiles', 'profile_id', 'profiles', list(profile_id) FROM integration_profiles
    UNION ALL SELECT 'campaigns', 'profile_id', 'profiles', list(profile_id) FROM campaigns
    UNION ALL SELECT 'campaign_facts', 'campaign_id', 'campaigns', list(campaign_id) FROM campaign_facts
    UNION ALL SELECT 'keyword_subscriptions', 'organization_id', 'organizations', list(organization_id)
        FROM keyword_subscriptions
    UNION ALL SELECT 'org_resources', 'organization_id', 'organizations', list(organization_id) FROM org_resources
),
known(target, id) AS (
    SELECT 'organizations', id FROM organizations
    UNION ALL SELECT 'segments', id FROM segments
    UNION ALL SELECT 'integrations', id FROM account_integrations
    UNION ALL SELECT 'profiles', id FROM ad_profiles
    UNION ALL SELECT 'campaigns', id FROM campaigns
),
orphans AS (
    SELECT table_name, column_name, count(id) AS orphan_rows, count(DISTINCT id) AS orphan_ids
    FROM (SELECT table_name, column_name, target, unnest(ids) AS id FROM foreign_keys)
    ANTI JOIN known USING (target, id)
    GROUP BY ALL
)
SELECT
    table_name, column_name, coalesce(len(ids), 0) AS row_count, coalesce(len(ids) - list_count(ids), 0) AS null_rows,
    coalesce(orphan_rows, 0) AS orphan_rows, coalesce(orphan_ids, 0) AS orphan_ids
FROM foreign_keys
LEFT JOIN orphans USING (table_name, column_name)
