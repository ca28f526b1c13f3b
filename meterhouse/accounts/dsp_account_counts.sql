-- uses: active_profile_links
SELECT
    organization_id,
    count(DISTINCT profile_id) AS dsp_advertising_accounts, count(DISTINCT advertiser_id) AS dsp_advertisers
FROM active_profile_links
JOIN (SELECT id AS profile_id, unnest(dsp_advertiser_ids) AS advertiser_id FROM ad_profiles) USING (profile_id)
GROUP BY ALL
