-- uses: billing_months as periods, metered_versions
SELECT period, version_id, segment_id, organization_id, product_id FROM metered_versions WHERE not_deactivated
