-- uses: agency_paths, active_profile_links, campaign_day_totals
WITH trees AS (SELECT ancestor, count(*) AS tree_size, max(steps) AS tree_depth FROM agency_paths GROUP BY ALL),
reached AS (
    SELECT DISTINCT ancestor, id AS campaign_id
    FROM agency_paths
    JOIN active_profile_links ON organization_id = member
    JOIN campaigns USING (profile_id)
)
SELECT
    ancestor AS organization_id, tree_size, tree_depth,
    count(DISTINCT campaign_id) AS campaigns, coalesce(sum(cost__sum), 0) AS cost
FROM trees
LEFT JOIN reached USING (ancestor)
LEFT JOIN campaign_day_totals USING (campaign_id)
WHERE tree_size > 1
GROUP BY ALL
