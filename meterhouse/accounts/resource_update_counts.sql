-- uses: seller_account_counts, rulebook_counts, dashboard_counts, automation_counts
SELECT *
FROM seller_account_counts
FULL JOIN rulebook_counts USING (day, organization_id)
FULL JOIN dashboard_counts USING (day, organization_id)
FULL JOIN automation_counts USING (day, organization_id)
