-- Campaign days with their month and marketplace.
-- uses: campaign_day_totals
SELECT t.*, date_trunc('month', report_date_day)::DATE AS month, country_code
FROM campaign_day_totals t
LEFT JOIN campaigns c ON c.id = t.campaign_id
LEFT JOIN ad_profiles p ON p.id = c.profile_id
