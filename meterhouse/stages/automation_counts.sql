-- uses: stamped_resources
WITH tasks AS (
    SELECT *, CASE WHEN enabled_int = 1 THEN capability_id END AS running
    FROM stamped_resources
    WHERE kind = 'automation_task'
)
SELECT
    day, organization_id,
    count(*) FILTER (enabled_int = 1) AS enabled_automations,
    count(*) FILTER (running = 'time_parting') AS enabled_time_parting_automations,
    count(*) FILTER (running = 'roi_optimization') AS enabled_roi_optimization_automations,
    count(*) FILTER (running = 'advanced_budget_control') AS enabled_advanced_budget_control_automations,
    count(*) FILTER (running = 'asin_harvesting') AS enabled_asin_harvesting_automations,
    count(*) FILTER (running = 'budget_pacing') AS enabled_budget_pacing_automations,
    count(*) FILTER (running = 'keyword_harvesting') AS enabled_keyword_harvesting_automations,
    count(*) FILTER (running = 'sov_targeting') AS enabled_sov_targeting_automations
FROM tasks
GROUP BY ALL
