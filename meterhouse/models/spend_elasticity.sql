-- uses: campaign_day_totals
WITH points AS (
    SELECT campaign_id, ln(cost__sum) AS x, ln(attributed_sales_14_day__sum) AS y
    FROM campaign_day_totals
    WHERE campaign_id IS NOT NULL AND cost__sum > 0 AND attributed_sales_14_day__sum > 0
)
SELECT
    campaign_id, count(*) AS fitted_days, regr_slope(y, x) AS elasticity, corr(y, x) ** 2 AS r_squared,
    exp(regr_intercept(y, x) + regr_slope(y, x) * ln(2 * exp(avg(x)))) AS sales_at_double_cost
FROM points
GROUP BY campaign_id
HAVING count(*) >= 30 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
