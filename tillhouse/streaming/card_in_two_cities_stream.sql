SELECT msg_offset, customer_id, sale_timestamp, city, lag(msg_offset) OVER card AS previous_offset,
       lag(sale_timestamp) OVER card AS previous_timestamp, lag(city) OVER card AS previous_city
FROM {message_sales} JOIN dim_stores USING (store_id)
WHERE customer_id IS NOT NULL AND sale_timestamp IS NOT NULL AND city IS NOT NULL
WINDOW card AS (PARTITION BY customer_id ORDER BY sale_timestamp, msg_offset)
QUALIFY previous_city <> city AND sale_timestamp <= previous_timestamp + INTERVAL 10 MINUTE
