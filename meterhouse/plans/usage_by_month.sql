-- The usage report's rows for every month of the billing history.
-- uses: billing_months as periods, product_usage
SELECT
    o.id AS org_id, o.name, o.salesforce_id, o.agency_id, o.asin_cap,
    EXISTS (
        FROM permission_grants g WHERE g.holder_id = o.id AND g.codename = 'feature_manage_org_segments'
    ) AS has_access_to_segment,
    (SELECT nullif(count(*), 0) FROM segments s WHERE s.organization_id = o.id AND s.enabled = 1) AS segment_count,
    (SELECT usage FROM product_usage u WHERE u.organization_id = o.id AND u.period = p.period) AS asin_count,
    p.lo AS date
FROM organizations o, periods p
WHERE o.enabled AND o.locked = 0
