SELECT * FROM main.campaign_facts WHERE loaded_at < TIMESTAMP '2024-03-01'
