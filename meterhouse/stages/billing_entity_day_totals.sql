-- uses: billing_entity_campaigns, rated_facts
SELECT billing_entity_id, report_date, sum(sales) AS sales, sum(cost) AS cost
FROM rated_facts
JOIN billing_entity_campaigns USING (campaign_id)
WHERE report_date BETWEEN DATE '2023-01-01' AND DATE '2024-03-31'
GROUP BY ALL
