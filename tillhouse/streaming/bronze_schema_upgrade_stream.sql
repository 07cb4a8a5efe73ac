SELECT store_id,
       CASE WHEN arrived_at >= TIMESTAMPTZ '2025-03-31 18:00:00Z' THEN payment_method END AS payment_method,
       count(*) AS line_count, sum(line_item_total)::DECIMAL(28, 2) AS amount
FROM {message_lines}
GROUP BY 1, 2
