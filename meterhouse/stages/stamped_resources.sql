-- Resources with an owner that are stamped at a midnight of the daily reports.
-- uses: report_days
SELECT updated_at AS day, *
FROM org_resources
WHERE organization_id IS NOT NULL AND updated_at IN (SELECT lo FROM report_days)
