-- The midnights of the daily reports.
-- uses: billing_days
SELECT * FROM billing_days WHERE period >= DATE '2024-01-01'
