-- uses: segment_counts, member_counts, dsp_account_counts
SELECT *
FROM (SELECT id AS organization_id FROM organizations)
LEFT JOIN segment_counts USING (organization_id)
LEFT JOIN member_counts USING (organization_id)
LEFT JOIN dsp_account_counts USING (organization_id)
