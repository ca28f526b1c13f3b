-- uses: product_tracking_spells, billing_months
WITH clipped AS (
    SELECT
        period AS month, organization_id, lo + INTERVAL 1 MONTH AS next_lo,
        greatest(spell_start, lo) AS starts, least(spell_end, next_lo) AS ends
    FROM product_tracking_spells, billing_months
    WHERE starts < ends
),
steps AS (
    SELECT month, organization_id, next_lo, unnest([starts, ends]) AS moment, unnest([1, -1]) AS step FROM clipped
),
levels AS (
    SELECT
        month, organization_id, moment,
        sum(sum(step)) OVER in_order AS level,
        date_diff('microsecond', moment, lead(moment) OVER in_order) AS lasts,
        date_diff('microsecond', month::TIMESTAMP, next_lo) AS month_length
    FROM steps
    GROUP BY month, organization_id, next_lo, moment
    WINDOW in_order AS (PARTITION BY month, organization_id ORDER BY moment)
)
SELECT
    month, organization_id, max(level)::BIGINT AS peak_products,
    first(moment ORDER BY level DESC, moment) AS peak_at,
    sum(level * lasts) / any_value(month_length) AS average_products
FROM levels
GROUP BY ALL
