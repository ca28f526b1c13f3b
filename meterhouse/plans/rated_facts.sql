-- Every fact paired with every rate row of its day and currency.
SELECT
    f.* EXCLUDE (combined_attributed_sales_14_day, cost),
    f.combined_attributed_sales_14_day::DECIMAL(30, 2) * r.rate AS sales,
    f.cost::DECIMAL(30, 2) * r.rate AS cost
FROM campaign_facts f
JOIN currency_conversions r
  ON r.rate_date = f.report_date AND r.from_currency_id = f.currency_code_id AND r.to_currency_id = 'USD'
