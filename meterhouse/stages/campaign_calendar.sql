-- uses: billing_entity_campaigns, billing_days
SELECT billing_entity_id, campaign_id, period AS report_date FROM billing_entity_campaigns, billing_days
