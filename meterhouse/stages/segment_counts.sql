SELECT organization_id, count(*) AS segment_count
FROM segments
WHERE enabled = 1 AND organization_id IS NOT NULL
GROUP BY ALL
