SELECT organization_id, count(*) AS org_members
FROM org_resources
WHERE kind = 'member' AND organization_id IS NOT NULL
GROUP BY ALL
