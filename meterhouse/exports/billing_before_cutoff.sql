-- uses: facts_before_cutoff as campaign_facts, billing_entity_ad_daily
SELECT * FROM billing_entity_ad_daily
