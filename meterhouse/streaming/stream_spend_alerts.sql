-- uses: campaign_day_totals, campaign_month_totals
WITH running AS (
    SELECT
        campaign_id, date_trunc('month', report_date_day)::DATE AS month, report_date_day AS alert_day,
        sum(cost__sum) OVER (PARTITION BY campaign_id, month ORDER BY report_date_day) AS cost_to_date
    FROM campaign_day_totals
)
SELECT r.*, p.cost AS previous_cost
FROM running r
JOIN campaign_month_totals p ON p.campaign_id = r.campaign_id AND p.month + INTERVAL 1 MONTH = r.month
WHERE p.cost > 0 AND cost_to_date > p.cost
QUALIFY alert_day = min(alert_day) OVER (PARTITION BY r.campaign_id, r.month)
