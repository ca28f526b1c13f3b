-- uses: eligible_organizations, segment_access_ids
SELECT id AS organization_id, * EXCLUDE (id), id IN (FROM segment_access_ids) AS has_access_to_segment
FROM eligible_organizations
