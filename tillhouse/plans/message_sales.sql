-- Every message with the fields of its sale; a field that does not fit its type is null.
SELECT msg_offset, arrived_at, value, document IS NOT NULL AS readable,
       json_extract_string(document, '$.transaction_id') AS transaction_id,
       CASE WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\d')
                 THEN TRY_CAST(stamp || ' 00:00:00Z' AS TIMESTAMPTZ)
            WHEN regexp_matches(stamp, '[T ]24') THEN NULL
            WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?')
                 THEN TRY_CAST(stamp || 'Z' AS TIMESTAMPTZ)
            WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[-+]\d\d(:?\d\d)?)')
                 THEN TRY_CAST(stamp AS TIMESTAMPTZ)
       END AS sale_timestamp,
       TRY_CAST(regexp_extract(json_extract(document, '$.store_id')::VARCHAR, '^-?\d+$') AS BIGINT) AS store_id,
       json_extract_string(document, '$.customer_id') AS customer_id,
       CASE WHEN json_type(document, '$.products') = 'ARRAY'
            THEN json_extract(document, '$.products[*]') END AS products,
       TRY_CAST(json_extract_string(document, '$.total_amount') AS DECIMAL(10, 2)) AS total_amount,
       json_extract_string(document, '$.payment_method') AS payment_method
FROM (SELECT *, json_extract_string(document, '$.timestamp_utc') AS stamp FROM {readable_messages})
