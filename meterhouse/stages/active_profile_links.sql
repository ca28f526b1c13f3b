SELECT i.organization_id, l.profile_id, l.updated_at
FROM integration_profiles l
JOIN account_integrations i ON i.id = l.account_integration_id AND i.active_int = 1
WHERE l.status = 'active' AND l.selected_status = 'active'
  AND i.organization_id IS NOT NULL AND l.profile_id IS NOT NULL
