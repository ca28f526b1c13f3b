WITH lags AS (SELECT report_date, (loaded_at::DATE - report_date)::INT AS waited FROM campaign_facts)
SELECT
    report_date, count(*) AS fact_rows, count(*) FILTER (waited > 1) AS late_rows,
    list(waited ORDER BY waited)[(95 * count(*) + 99) // 100] AS days_to_95,
    list(waited ORDER BY waited)[(99 * count(*) + 99) // 100] AS days_to_99,
    max(waited) AS max_lag
FROM lags
WHERE report_date IS NOT NULL
GROUP BY report_date
