-- uses: report_days
SELECT
    updated_date AS day, organization_id,
    count(*) FILTER (subscription_state = 'enabled') AS sov_keywords_enabled,
    count(*) FILTER (subscription_state <> 'enabled') AS sov_keywords_disabled
FROM keyword_subscriptions
WHERE organization_id IS NOT NULL AND updated_date IN (SELECT lo FROM report_days)
GROUP BY ALL
