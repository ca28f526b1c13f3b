-- uses: billing_entity_campaigns, campaign_day_totals, billing_days
WITH series AS (
    SELECT
        billing_entity_id, period AS report_date_day, count(*) AS owned_campaigns,
        count(t.campaign_id) AS reporting_campaigns, count(*) FILTER (cost__sum > 0) AS spending_campaigns,
        sum(cost__sum) AS cost
    FROM (SELECT * FROM billing_entity_campaigns, billing_days) owned
    LEFT JOIN campaign_day_totals t ON t.campaign_id = owned.campaign_id AND t.report_date_day = period
    GROUP BY billing_entity_id, period
)
SELECT *, (report_date_day - max(report_date_day) FILTER (spending_campaigns > 0) OVER so_far)::INT AS days_since_spend
FROM series
WINDOW so_far AS (PARTITION BY billing_entity_id ORDER BY report_date_day)
