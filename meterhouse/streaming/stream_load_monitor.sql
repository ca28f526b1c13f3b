WITH judged AS (
    SELECT
        loaded_at, loaded_at::DATE - report_date > 1 AS late,
        EXISTS (
            FROM currency_conversions
            WHERE rate_date = report_date AND from_currency_id = currency_code_id AND to_currency_id = 'USD'
              AND rate IS NOT NULL
        ) AS convertible
    FROM campaign_facts
)
SELECT
    time_bucket(INTERVAL 6 HOUR, loaded_at) - to_hours(earlier) AS window_start, count(*) AS fact_rows,
    count(*) FILTER (late) AS late_rows, count(*) FILTER (NOT convertible) AS unconvertible_rows
FROM judged, (VALUES (0), (6), (12), (18)) AS spans(earlier)
GROUP BY ALL
