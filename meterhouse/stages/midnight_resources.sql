-- uses: report_days
SELECT updated_at AS day, organization_id, kind, enabled_int, capability_id, seller_account_id
FROM org_resources
WHERE updated_at IN (SELECT lo FROM report_days)
    AND organization_id IS NOT NULL
    AND (kind IN ('automation_task', 'dashboard', 'rulebook') OR kind = 'seller_account' AND seller_account IS NOT NULL)
