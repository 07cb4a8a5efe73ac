SELECT transaction_id, sale_timestamp, store_id, customer_id,
       TRY_CAST(sum(quantity * unit_price::DECIMAL(28, 2)) OVER sale AS DECIMAL(10, 2)) AS total_amount,
       (row_number() OVER (sale ORDER BY product_id))::INT AS line_number, product_id, quantity, unit_price
FROM {silver_dedup}
WHERE transaction_id IS NOT NULL
WINDOW sale AS (PARTITION BY transaction_id, sale_timestamp, store_id, customer_id)
