SELECT DISTINCT * FROM campaign_facts
