WITH moments AS (
    SELECT customer_id, store_id, sale_timestamp, count(*) AS lines, coalesce(sum(line_item_total), 0) AS amount,
           sale_timestamp > lag(sale_timestamp) OVER visitor + INTERVAL 30 MINUTE AS opens
    FROM {message_lines}
    WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND sale_timestamp IS NOT NULL
    GROUP BY customer_id, store_id, sale_timestamp
    WINDOW visitor AS (PARTITION BY customer_id, store_id ORDER BY sale_timestamp)
)
SELECT customer_id, store_id, min(sale_timestamp) AS visit_start, max(sale_timestamp) AS visit_end,
       sum(lines)::BIGINT AS line_count, sum(amount)::DECIMAL(28, 2) AS amount
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id, store_id ORDER BY sale_timestamp) AS visit
    FROM moments
)
GROUP BY customer_id, store_id, visit
