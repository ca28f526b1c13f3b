SELECT DISTINCT permission_id
FROM permission_grants
WHERE codename = 'feature_manage_org_segments' AND permission_id IS NOT NULL
