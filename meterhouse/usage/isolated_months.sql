-- The months of the billing history, metered for each organization alone.
-- uses: billing_months
SELECT * REPLACE (true AS isolated) FROM billing_months
