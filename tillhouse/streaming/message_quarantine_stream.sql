SELECT msg_offset, arrived_at, transaction_id,
       CASE WHEN NOT readable THEN 'unreadable'
            WHEN transaction_id IS NULL THEN 'no_transaction_id'
            WHEN sale_timestamp IS NULL THEN 'bad_time'
            WHEN coalesce(len(products), 0) = 0 THEN 'no_products'
            WHEN msg_offset IN (
                SELECT msg_offset FROM {message_lines}
                WHERE product_id IS NULL OR quantity IS NULL OR unit_price IS NULL
            ) THEN 'bad_line'
       END AS reason
FROM {message_sales}
WHERE reason IS NOT NULL
