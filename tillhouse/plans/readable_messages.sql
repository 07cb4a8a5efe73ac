-- Every message, with its JSON document if that is one complete object.
SELECT msg_offset, arrived_at, value,
       CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS document
FROM (SELECT *, TRY(decode(value)) AS text FROM till_messages)
