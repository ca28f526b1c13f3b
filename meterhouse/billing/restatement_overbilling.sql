-- uses: billing_entity_campaigns, surplus_facts as campaign_facts, rated_facts
SELECT
    billing_entity_id, date_trunc('month', report_date)::DATE AS month,
    count(DISTINCT (campaign_id, ad_group_id, report_date, place)) AS surplus_rows,
    coalesce(sum(sales), 0) AS surplus_sales, coalesce(sum(cost), 0) AS surplus_cost
FROM rated_facts
JOIN billing_entity_campaigns USING (campaign_id)
WHERE report_date BETWEEN DATE '2023-01-01' AND DATE '2024-03-31'
GROUP BY ALL
