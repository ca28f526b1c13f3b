-- uses: active_profile_links, organization_payers
SELECT
    billing_entity_id, c.id AS campaign_id,
    count(DISTINCT organization_id) AS organization_count, count(*) OVER (PARTITION BY c.id) AS entity_count
FROM campaigns c
JOIN active_profile_links USING (profile_id)
JOIN organization_payers USING (organization_id)
GROUP BY billing_entity_id, c.id
