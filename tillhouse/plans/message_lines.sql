-- One priced line per element of a message's products.
SELECT * EXCLUDE (item), TRY_CAST(quantity * unit_price::DECIMAL(28, 2) AS DECIMAL(18, 2)) AS line_item_total
FROM (
    SELECT *,
           TRY_CAST(regexp_extract(json_extract(item, '$.product_id')::VARCHAR, '^-?\d+$') AS BIGINT) AS product_id,
           TRY_CAST(regexp_extract(json_extract(item, '$.quantity')::VARCHAR, '^-?\d+$') AS INTEGER) AS quantity,
           TRY_CAST(json_extract_string(item, '$.unit_price') AS DECIMAL(10, 2)) AS unit_price
    FROM (
        SELECT msg_offset, arrived_at, payment_method, transaction_id, sale_timestamp, store_id, customer_id,
               unnest(products) AS item
        FROM {message_sales}
    )
)
