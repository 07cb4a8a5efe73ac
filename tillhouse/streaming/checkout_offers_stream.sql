WITH bought AS (
    SELECT DISTINCT msg_offset, transaction_id, product_id FROM {message_lines} WHERE quantity > 0
)
SELECT msg_offset, transaction_id, product_a AS basket_product_id, product_b AS offered_product_id,
       basket_count / with_a AS confidence
FROM bought JOIN {product_pairs} ON product_id = product_a
WHERE basket_count >= 5
  AND NOT EXISTS (FROM bought AS other WHERE other.msg_offset = bought.msg_offset AND other.product_id = product_b)
QUALIFY row_number() OVER (PARTITION BY msg_offset ORDER BY confidence DESC, product_b, product_a) = 1
