SELECT msg_offset, transaction_id, store_id, total_amount AS stated_total, lines_total,
       (total_amount - lines_total)::DECIMAL(28, 2) AS difference,
       CASE WHEN total_amount IS NULL THEN 'no_total'
            WHEN unpriced THEN 'unpriced_line'
            WHEN total_amount <> lines_total THEN 'mismatch'
       END AS finding
FROM {message_sales} AS sales
JOIN (
    SELECT msg_offset, sum(line_item_total)::DECIMAL(28, 2) AS lines_total,
           bool_or(line_item_total IS NULL) AS unpriced
    FROM {message_lines}
    GROUP BY msg_offset
) AS totals USING (msg_offset)
WHERE finding IS NOT NULL
