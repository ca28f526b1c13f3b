-- uses: active_profile_links
SELECT DISTINCT organization_id, profile_id FROM active_profile_links
