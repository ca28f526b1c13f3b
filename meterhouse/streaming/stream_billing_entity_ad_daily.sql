-- uses: billing_entity_ad_daily
SELECT * FROM billing_entity_ad_daily
