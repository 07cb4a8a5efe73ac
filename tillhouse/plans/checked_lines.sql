-- Every silver row with its place among the rows of its key, and the first constraint that its values break.
SELECT *,
       row_number() OVER (
           PARTITION BY transaction_id, product_id
           ORDER BY sale_timestamp, store_id, store_name, city, customer_id, product_name, category,
                    quantity, unit_price, line_item_total
       ) AS place,
       timezone('UTC', sale_timestamp) AS utc_time,
       strftime(timezone('UTC', sale_timestamp), '%Y%m%d')::BIGINT AS date_key,
       CASE WHEN transaction_id IS NULL OR product_id IS NULL THEN 'null_key'
            WHEN sale_timestamp IS NULL THEN 'no_time'
            WHEN length(transaction_id) > 255 OR length(customer_id) > 255 THEN 'too_long'
            WHEN abs(line_item_total) >= 100000000 THEN 'overflow'
            WHEN store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM dim_stores) THEN 'unknown_store'
            WHEN product_id NOT IN (SELECT product_id FROM dim_products) THEN 'unknown_product'
       END AS flaw
FROM silver_sales
