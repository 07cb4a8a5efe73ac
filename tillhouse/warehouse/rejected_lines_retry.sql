SELECT transaction_id AS sale_id, date_key, store_id, product_id, customer_id, quantity AS quantity_sold,
       unit_price, TRY_CAST(line_item_total AS DECIMAL(10, 2)) AS total_amount
FROM {checked_lines} AS line
WHERE place = 1 AND flaw = 'unknown_product' AND product_id IN (SELECT product_id FROM {valid_changes})
  AND NOT EXISTS (FROM fact_sales WHERE sale_id = line.transaction_id AND product_id = line.product_id)
