-- uses: rated_facts
SELECT report_date, currency_code_id, count(*) AS matched_pairs, sum(sales) AS sales, sum(cost) AS cost
FROM rated_facts
GROUP BY ALL
