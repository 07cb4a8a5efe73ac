SELECT msg_offset, arrived_at, timezone('UTC', arrived_at)::DATE AS arrival_date,
       octet_length(value) AS byte_count, sha256(value) AS value_sha256
FROM till_messages
