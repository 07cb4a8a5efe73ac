SELECT transaction_id, product_id, count(*) AS row_count, count(DISTINCT line) AS versions,
       CASE WHEN transaction_id IS NULL OR product_id IS NULL THEN 'null_key'
            WHEN versions = 1 THEN 'exact_copies'
            ELSE 'conflict'
       END AS violation
FROM silver_sales AS line
GROUP BY transaction_id, product_id
HAVING count(*) > 1 OR transaction_id IS NULL OR product_id IS NULL
