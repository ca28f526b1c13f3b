WITH RECURSIVE enabled AS (
    SELECT DISTINCT organization_id, capability_id
    FROM org_resources
    WHERE kind = 'automation_task' AND enabled_int = 1 AND organization_id IS NOT NULL AND capability_id IS NOT NULL
),
subsets(organization_id, members) AS (
    SELECT organization_id, [capability_id] FROM enabled
    UNION ALL
    SELECT organization_id, list_append(members, capability_id)
    FROM subsets
    JOIN enabled USING (organization_id)
    WHERE capability_id > members[-1]
),
baskets AS (SELECT count(DISTINCT organization_id) AS total FROM enabled)
SELECT
    array_to_string(members, ',') AS bundle, len(members)::INT AS bundle_size,
    count(*) AS organization_count, count(*) / total AS support
FROM subsets, baskets
GROUP BY members, total
HAVING count(*) >= 5 AND count(*) * 50 >= total
