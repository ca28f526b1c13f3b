-- The last midnight of the billing history.
-- uses: billing_days
SELECT * FROM billing_days WHERE period = DATE '2024-03-31'
