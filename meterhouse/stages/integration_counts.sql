-- uses: report_days
SELECT updated_at AS day, organization_id, count(*) AS advertising_integrations
FROM account_integrations
WHERE organization_id IS NOT NULL AND updated_at IN (SELECT lo FROM report_days)
GROUP BY ALL
