WITH objects AS (
    SELECT msg_offset, arrived_at, 'sale' AS scope, document::JSON AS object FROM {readable_messages}
    UNION ALL
    SELECT msg_offset, arrived_at, 'product', unnest(products) FROM {message_sales}
)
SELECT scope, member.key AS field_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type)
       END AS json_type,
       CASE scope
            WHEN 'sale' THEN member.key IN ('transaction_id', 'timestamp_utc', 'store_id', 'customer_id',
                                            'products', 'total_amount')
            ELSE member.key IN ('product_id', 'quantity', 'unit_price')
       END AS declared,
       count(DISTINCT msg_offset) AS message_count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM objects, json_each(object) AS member
WHERE json_type(object) = 'OBJECT'
GROUP BY ALL
