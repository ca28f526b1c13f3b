-- uses: billing_months as periods, metered_versions
SELECT DISTINCT period, version_id FROM metered_versions WHERE oldest_migrated
