-- uses: billing_entity_campaigns, campaign_month_totals
SELECT
    billing_entity_id, month, (row_number() OVER (peers ORDER BY cost DESC, campaign_id))::INT AS cost_rank,
    campaign_id, cost, sales, cost::DOUBLE / (sum(cost) OVER peers)::DOUBLE AS cost_share
FROM campaign_month_totals
JOIN billing_entity_campaigns USING (campaign_id)
WHERE cost > 0
WINDOW peers AS (PARTITION BY billing_entity_id, month)
QUALIFY cost_rank <= 5
