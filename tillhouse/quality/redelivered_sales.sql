SELECT transaction_id, count(*) AS deliveries, count(DISTINCT value) AS versions, min(msg_offset) AS first_offset,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       coalesce(sum(amount) FILTER (delivery > 1), 0)::DECIMAL(28, 2) AS extra_amount
FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY msg_offset) AS delivery
    FROM {message_sales} AS sales
    LEFT JOIN (SELECT msg_offset, sum(line_item_total) AS amount FROM {message_lines} GROUP BY ALL) AS totals
        USING (msg_offset)
    WHERE transaction_id IS NOT NULL
)
GROUP BY transaction_id
HAVING count(*) > 1
