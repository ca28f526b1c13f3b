-- uses: billing_entity_ad_daily, billing_months
WITH spend AS (
    SELECT billing_entity_id, date_trunc('month', report_date_day)::DATE AS period, sum(cost__sum) AS spent
    FROM billing_entity_ad_daily
    GROUP BY ALL
    HAVING spent > 0
),
active AS (SELECT *, min(period) OVER (PARTITION BY billing_entity_id) AS cohort_month FROM spend),
cohorts AS (
    SELECT cohort_month, count(*) AS cohort_size, sum(spent) AS first_cost
    FROM active
    WHERE period = cohort_month
    GROUP BY ALL
)
SELECT
    cohort_month, date_diff('month', cohort_month, period)::INT AS months_since, cohort_size,
    count(spent) AS active_entities, coalesce(sum(spent), 0) AS cost,
    coalesce(sum(spent), 0)::DOUBLE / any_value(first_cost)::DOUBLE AS cost_retention
FROM cohorts
JOIN billing_months ON period >= cohort_month
LEFT JOIN active USING (cohort_month, period)
GROUP BY ALL
