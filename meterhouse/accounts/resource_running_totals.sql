-- uses: report_days
WITH stamps(organization_id, stamp, kind) AS (
    SELECT organization_id, updated_at, 'integration' FROM account_integrations
    UNION ALL
    SELECT organization_id, updated_date, 'keyword' FROM keyword_subscriptions WHERE subscription_state = 'enabled'
    UNION ALL
    SELECT organization_id, updated_at, kind FROM org_resources WHERE kind <> 'automation_task' OR enabled_int = 1
)
SELECT
    lo AS day, o.id AS organization_id,
    count(*) FILTER (kind = 'integration') AS integrations,
    count(*) FILTER (kind = 'keyword') AS enabled_keywords,
    count(*) FILTER (kind = 'automation_task') AS enabled_automations,
    count(*) FILTER (kind = 'rulebook') AS rulebooks,
    count(*) FILTER (kind = 'dashboard') AS dashboards
FROM organizations o
JOIN report_days ON o.created_date <= lo
LEFT JOIN stamps s ON s.organization_id = o.id AND stamp <= lo
GROUP BY lo, o.id
