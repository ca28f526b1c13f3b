SELECT v.*, s.organization_id, s.legacy_segment_id IS NOT NULL AS migrated
FROM segment_versions v
JOIN segments s ON s.id = v.segment_id AND s.is_demo = 0
