SELECT product_id, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM segment_versions
WHERE product_id IS NOT NULL
GROUP BY product_id
QUALIFY approx_rows * 1000 >= total_rows
