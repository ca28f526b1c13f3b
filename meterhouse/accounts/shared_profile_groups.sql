-- uses: active_profile_links
WITH RECURSIVE holdings AS (
    SELECT DISTINCT organization_id, profile_id, coalesce(agency_id, id) AS payer_id
    FROM active_profile_links
    JOIN organizations ON id = organization_id
),
reach(organization_id, origin) AS (
    SELECT organization_id, organization_id FROM holdings
    UNION
    SELECT neighbour.organization_id, origin
    FROM reach
    JOIN holdings own USING (organization_id)
    JOIN holdings neighbour ON neighbour.profile_id = own.profile_id AND neighbour.organization_id > origin
),
members AS (SELECT organization_id, min(origin) AS group_id FROM reach GROUP BY ALL),
sizes AS (
    SELECT
        group_id, count(DISTINCT organization_id) AS group_size,
        count(DISTINCT profile_id) AS group_profiles, count(DISTINCT payer_id) AS group_entities
    FROM members
    JOIN holdings USING (organization_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (group_id)
