-- uses: billing_entity_campaigns, campaign_month_totals
WITH owed AS (
    SELECT
        *, (round(cost, 2) * 100)::BIGINT AS cents,
        row_number() OVER (PARTITION BY campaign_id, month ORDER BY billing_entity_id) AS turn
    FROM campaign_month_totals
    JOIN billing_entity_campaigns USING (campaign_id)
    WHERE cost IS NOT NULL
),
shares AS (
    SELECT *, sign(cents) * (abs(cents) // entity_count + (turn <= abs(cents) % entity_count)::INT) AS part FROM owed
)
SELECT billing_entity_id, month, count(*) AS campaigns, sum(cents * 0.01) AS full_cost, sum(part * 0.01) AS split_cost
FROM shares
GROUP BY ALL
