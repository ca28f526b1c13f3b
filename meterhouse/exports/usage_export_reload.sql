-- uses: asin_usage_monthly
SELECT * REPLACE (nullif(name, '') AS name, nullif(salesforce_id, '') AS salesforce_id), last_day(date) AS export_date
FROM asin_usage_monthly
