SELECT DISTINCT keyword_id FROM keyword_subscriptions WHERE keyword_id IS NOT NULL AND NOT platform_managed
