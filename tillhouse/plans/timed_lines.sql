-- The lines that have a sale time, each with its minutely trigger and whether it was ten minutes late by then.
SELECT *, coalesce(date_trunc('minute', sale_timestamp) + INTERVAL 11 MINUTE <= max(sale_timestamp) OVER earlier, false)
           AS late
FROM (SELECT *, date_trunc('minute', arrived_at) + INTERVAL 1 MINUTE AS trigger_time FROM {message_lines})
LEFT JOIN dim_stores USING (store_id) LEFT JOIN dim_products USING (product_id)
WHERE sale_timestamp IS NOT NULL
WINDOW earlier AS (ORDER BY epoch_us(trigger_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
