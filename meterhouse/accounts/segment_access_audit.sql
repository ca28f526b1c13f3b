-- uses: non_demo_versions
WITH grants AS (SELECT * FROM permission_grants WHERE codename = 'feature_manage_org_segments'),
audited AS (
    SELECT
        o.id AS organization_id,
        CASE
            WHEN o.id IN (SELECT holder_id FROM grants WHERE holder_type = 'organization') THEN 'direct'
            WHEN o.id IN (SELECT holder_id FROM grants) THEN 'group_id_only'
            ELSE 'none'
        END AS access_source,
        (
            SELECT count(DISTINCT product_id) FROM non_demo_versions v
            WHERE v.organization_id = o.id AND inactive_at IS NULL
        ) AS open_products
    FROM organizations o
)
SELECT *, open_products > 0 AND access_source <> 'direct' AS uses_without_grant FROM audited
