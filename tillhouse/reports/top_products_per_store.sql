SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY amount DESC, product_id)::INT AS product_rank,
       product_id, product_name, units, amount,
       CASE WHEN sum(amount) OVER store > 0 THEN amount::DOUBLE / sum(amount) OVER store::DOUBLE END AS store_share
FROM (
    SELECT store_id, product_id, product_name, coalesce(sum(quantity_sold), 0)::BIGINT AS units,
           coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS amount
    FROM fact_sales LEFT JOIN dim_products USING (product_id)
    WHERE store_id IS NOT NULL
    GROUP BY ALL
)
WINDOW store AS (PARTITION BY store_id)
QUALIFY product_rank <= 10
