-- uses: campaign_day_totals
WITH accumulated AS (
    SELECT
        campaign_id, report_date_day, cost__sum AS cost,
        sum(cost__sum) OVER (ORDER BY report_date_day, campaign_id) AS cumulative_cost
    FROM campaign_day_totals
    WHERE campaign_id IS NOT NULL AND cost__sum > 0
)
SELECT *, floor(cumulative_cost)::BIGINT // 10000 - floor(cumulative_cost - cost)::BIGINT // 10000 AS points
FROM accumulated
WHERE points > 0
