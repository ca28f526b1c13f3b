-- Every organization with each organization on its agency chain, itself included.
WITH RECURSIVE walk(member, ancestor, next_up, visited) AS (
    SELECT id, id, agency_id, [id] FROM organizations
    UNION ALL
    SELECT member, id, agency_id, list_append(visited, id)
    FROM walk
    JOIN organizations ON id = next_up
    WHERE NOT list_contains(visited, id)
)
SELECT member, ancestor, next_up, (len(visited) - 1)::INT AS steps FROM walk
