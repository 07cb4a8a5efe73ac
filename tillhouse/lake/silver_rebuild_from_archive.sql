SELECT transaction_id, sale_timestamp, store_id, store_name, city, customer_id, product_id, product_name,
       category, quantity, unit_price, line_item_total
FROM {message_lines} AS lines
LEFT JOIN dim_stores USING (store_id)
LEFT JOIN {dim_products_upsert} AS products USING (product_id)
