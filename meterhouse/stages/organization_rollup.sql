-- uses: organization_daily_report
SELECT
    day, billing_entity_id,
    sum(COLUMNS('^advertising_|^dsp_|_central_accounts$'))::BIGINT,
    max(COLUMNS('^(spapi_marketplaces|sov_keyword_cap|asin_cap|ad_account_cap)$')),
    sum(COLUMNS('sov_keywords_|^rulebooks$'))::BIGINT,
    max(dashboard_cap) AS dashboard_cap, sum(dashboards)::BIGINT AS dashboards, max(user_cap) AS user_cap,
    sum(COLUMNS('^org_members$|_automations$|^asin_usage$'))::BIGINT
FROM organization_daily_report
GROUP BY day, billing_entity_id
