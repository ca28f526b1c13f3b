-- uses: billing_entity_day_totals
SELECT * FROM billing_entity_day_totals WHERE greatest(sales, cost) > 0
