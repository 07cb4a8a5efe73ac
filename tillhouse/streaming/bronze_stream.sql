SELECT transaction_id, sale_timestamp, store_id, customer_id, product_id, quantity, unit_price, line_item_total
FROM {message_lines}
