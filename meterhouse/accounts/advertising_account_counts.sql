-- uses: report_days, active_profile_links, integration_counts
WITH linked AS (
    SELECT
        updated_at AS day, organization_id, count(DISTINCT profile_id) AS advertising_accounts,
        count(DISTINCT country_code) AS advertising_marketplaces, count(*) AS advertising_campaigns
    FROM active_profile_links
    JOIN campaigns USING (profile_id)
    JOIN ad_profiles ON ad_profiles.id = profile_id
    WHERE updated_at IN (SELECT lo FROM report_days)
    GROUP BY ALL
)
SELECT * FROM integration_counts FULL JOIN linked USING (day, organization_id)
