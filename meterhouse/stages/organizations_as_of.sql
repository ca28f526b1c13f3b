-- uses: report_days
SELECT lo AS day, id AS organization_id, enabled, locked FROM organizations JOIN report_days ON created_date <= lo
