-- uses: active_profile_links
SELECT profile_id, organization_id, updated_at, country_code
FROM active_profile_links
JOIN ad_profiles ON id = profile_id
