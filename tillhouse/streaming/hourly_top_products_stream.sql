SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY amount DESC, product_id)::INT AS product_rank,
       product_id, product_name, units, amount
FROM (
    SELECT time_bucket(INTERVAL 1 HOUR, sale_timestamp) AS hour_start, product_id, product_name,
           sum(quantity)::BIGINT AS units, sum(line_item_total)::DECIMAL(28, 2) AS amount
    FROM {silver_stream}
    WHERE sale_timestamp IS NOT NULL AND product_id IS NOT NULL AND line_item_total IS NOT NULL
    GROUP BY ALL
)
QUALIFY product_rank <= 10
