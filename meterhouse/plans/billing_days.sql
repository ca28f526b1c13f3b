-- Every midnight of the billing history.
SELECT lo::DATE AS period, lo, lo AS hi, false AS isolated
FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) AS days(lo)
