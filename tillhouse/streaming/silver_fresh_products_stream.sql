WITH changes AS (
    SELECT * FROM {valid_changes}
    QUALIFY change_id = max(change_id) OVER (PARTITION BY product_id, changed_at)
)
SELECT msg_offset, transaction_id, sale_timestamp, l.store_id, store_name, city, customer_id, l.product_id,
       CASE WHEN change_id IS NULL THEN p.product_name ELSE c.product_name END AS product_name,
       CASE WHEN change_id IS NULL THEN p.category ELSE c.category END AS category,
       quantity, unit_price, line_item_total
FROM {message_lines} AS l
ASOF LEFT JOIN changes c ON l.product_id = c.product_id AND l.arrived_at >= c.changed_at
LEFT JOIN dim_products p ON l.product_id = p.product_id
LEFT JOIN dim_stores s ON l.store_id = s.store_id
