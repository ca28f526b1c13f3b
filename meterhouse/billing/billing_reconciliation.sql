-- uses: billing_entity_campaigns, campaign_day_totals, billing_entity_ad_daily
WITH counted AS (
    SELECT
        report_date, count(*) AS fact_rows,
        count(*) FILTER (NOT EXISTS (
            FROM currency_conversions
            WHERE rate_date = report_date AND from_currency_id = currency_code_id AND to_currency_id = 'USD'
        )) AS unconverted_rows
    FROM campaign_facts
    WHERE report_date BETWEEN DATE '2023-01-01' AND DATE '2024-03-31'
    GROUP BY report_date
),
spent AS (
    SELECT
        report_date_day AS report_date, sum(cost__sum) AS converted_cost,
        sum(cost__sum) FILTER (entity_count IS NULL) AS unowned_cost,
        sum(cost__sum * (entity_count - 1)) AS shared_extra_cost
    FROM campaign_day_totals
    LEFT JOIN (SELECT DISTINCT campaign_id, entity_count FROM billing_entity_campaigns) USING (campaign_id)
    GROUP BY ALL
),
hidden AS (
    SELECT report_date_day AS report_date, sum(cost__sum) AS hidden_cost
    FROM campaign_day_totals
    JOIN billing_entity_campaigns USING (campaign_id)
    ANTI JOIN billing_entity_ad_daily USING (billing_entity_id, report_date_day)
    GROUP BY ALL
),
billed AS (
    SELECT report_date_day AS report_date, sum(cost__sum) AS billed_cost FROM billing_entity_ad_daily GROUP BY ALL
)
SELECT report_date, fact_rows, unconverted_rows, coalesce(COLUMNS('_cost$'), 0)
FROM counted
LEFT JOIN spent USING (report_date)
LEFT JOIN hidden USING (report_date)
LEFT JOIN billed USING (report_date)
