SELECT DISTINCT holder_type, holder_id
FROM permission_grants
WHERE codename = 'feature_manage_org_segments' AND holder_id IS NOT NULL
