SELECT date_trunc('minute', sale_timestamp) AS window_start, store_id, count(*) AS line_count,
       sum(line_item_total)::DECIMAL(28, 2) AS total_sales
FROM {message_lines}
WHERE sale_timestamp IS NOT NULL
  AND (transaction_id IS NULL OR msg_offset IN (SELECT min(msg_offset) FROM {message_sales} GROUP BY transaction_id))
GROUP BY ALL
