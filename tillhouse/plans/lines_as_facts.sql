SELECT transaction_id AS sale_id, date_key, store_id, product_id, customer_id, quantity AS quantity_sold,
       unit_price, TRY_CAST(line_item_total AS DECIMAL(10, 2)) AS total_amount, place
FROM {checked_lines}
WHERE flaw IS NULL
