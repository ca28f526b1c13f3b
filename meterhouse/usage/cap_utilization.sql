-- uses: last_closed_day as periods, product_usage, active_profile_links
WITH counts(organization_id, resource, amount) AS (
    SELECT organization_id, 'asin', usage FROM product_usage
    UNION ALL SELECT organization_id, 'sov_keyword', count(DISTINCT keyword_id) FROM keyword_subscriptions
        WHERE subscription_state = 'enabled' AND NOT platform_managed GROUP BY ALL
    UNION ALL SELECT organization_id, 'ad_account', count(DISTINCT profile_id) FROM active_profile_links GROUP BY ALL
    UNION ALL SELECT organization_id, 'dashboard', count(*) FROM org_resources WHERE kind = 'dashboard' GROUP BY ALL
    UNION ALL SELECT organization_id, 'user', count(*) FROM org_resources WHERE kind = 'member' GROUP BY ALL
),
caps AS (
    SELECT
        id AS organization_id,
        unnest(['asin', 'sov_keyword', 'ad_account', 'dashboard', 'user']) AS resource,
        unnest([asin_cap, sov_keyword_cap, ad_account_cap, dashboard_cap, user_cap]) AS cap
    FROM organizations
    WHERE enabled AND locked = 0
)
SELECT
    organization_id, resource, coalesce(amount, 0) AS used, cap,
    CASE WHEN used > cap THEN used - cap ELSE 0 END AS over_by, CASE WHEN cap > 0 THEN used / cap END AS utilization
FROM caps
LEFT JOIN counts USING (organization_id, resource)
