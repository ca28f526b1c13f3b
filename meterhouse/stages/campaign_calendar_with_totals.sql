-- uses: campaign_calendar, rated_facts
SELECT campaign_id, report_date, billing_entity_id, sum(sales) AS sales, sum(cost) AS cost
FROM campaign_calendar
LEFT JOIN rated_facts USING (campaign_id, report_date)
GROUP BY ALL
