-- uses: report_days
SELECT
    updated_date AS day, organization_id,
    count(*) FILTER (subscription_state = 'enabled') AS non_free_sov_keywords_enabled,
    count(*) FILTER (subscription_state <> 'enabled') AS non_free_sov_keywords_disabled
FROM keyword_subscriptions
WHERE organization_id IS NOT NULL AND updated_date IN (SELECT lo FROM report_days)
  AND keyword_id IS NOT NULL AND NOT platform_managed
GROUP BY ALL
