-- uses: asin_usage_daily, asin_usage_monthly, billing_entity_ad_daily, organization_daily_report, billing_days
WITH files(report, export_date, column_count) AS (
    SELECT 'asin_usage_daily', period, 9 FROM billing_days WHERE year(period) = 2024
    UNION SELECT 'asin_usage_monthly', last_day(period), 9 FROM billing_days WHERE year(period) = 2023
    UNION SELECT 'billing_entity_ad_daily', period, 6 FROM billing_days
    UNION SELECT 'organization_daily_report', period, 40 FROM billing_days WHERE year(period) = 2024
),
records(report, export_date, control) AS (
    SELECT 'asin_usage_daily', date::DATE, asin_count::DECIMAL(38, 10) FROM asin_usage_daily
    UNION ALL SELECT 'asin_usage_monthly', last_day(date), asin_count FROM asin_usage_monthly
    UNION ALL SELECT 'billing_entity_ad_daily', report_date_day, cost__sum FROM billing_entity_ad_daily
    UNION ALL SELECT 'organization_daily_report', day::DATE, asin_usage FROM organization_daily_report
)
SELECT report, export_date, count(records.report) AS row_count, column_count, sum(control) AS control_total
FROM files
LEFT JOIN records USING (report, export_date)
GROUP BY ALL
