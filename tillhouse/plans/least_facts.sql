-- Per sale and product, the least of the facts that its valid silver lines give.
SELECT * EXCLUDE (place) FROM {lines_as_facts}
QUALIFY row_number() OVER (
    PARTITION BY sale_id, product_id ORDER BY date_key, store_id, customer_id, quantity_sold, unit_price, total_amount
) = 1
