-- uses: billing_entity_campaigns
WITH means AS (
    SELECT
        from_currency_id, month(rate_date) AS month_number,
        avg(rate) FILTER (year(rate_date) = 2023) AS prior_rate, avg(rate) FILTER (year(rate_date) = 2024) AS later_rate
    FROM currency_conversions
    WHERE to_currency_id = 'USD' AND month(rate_date) <= 3
    GROUP BY ALL
),
totals AS (
    SELECT
        billing_entity_id, make_date(2024, month_number, 1) AS month,
        coalesce(sum(cost * prior_rate) FILTER (year(report_date) = 2023), 0) AS prior_cost,
        coalesce(sum(cost * later_rate) FILTER (year(report_date) = 2024), 0) AS current_cost,
        coalesce(sum(cost * prior_rate) FILTER (year(report_date) = 2024), 0) AS constant_cost
    FROM campaign_facts
    JOIN means ON from_currency_id = currency_code_id AND month_number = month(report_date)
    JOIN billing_entity_campaigns USING (campaign_id)
    WHERE cost IS NOT NULL AND year(report_date) IN (2023, 2024) AND prior_rate IS NOT NULL AND later_rate IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN prior_cost > 0 THEN constant_cost / prior_cost END AS growth_factor FROM totals
