-- Every month of the billing history.
SELECT lo::DATE AS period, lo, last_day(lo) + TIME '23:59:59' AS hi, false AS isolated
FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-03-01', INTERVAL 1 MONTH) AS months(lo)
