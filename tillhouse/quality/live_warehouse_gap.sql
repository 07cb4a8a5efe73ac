WITH silver_sales AS (SELECT * FROM {silver_stream} WHERE sale_timestamp IS NOT NULL),
fates AS (
    SELECT store_id, coalesce(line_item_total, 0) AS amount,
           CASE WHEN flaw = 'null_key' THEN 'rejected'
                WHEN place > 1 THEN 'repeated'
                WHEN flaw IS NOT NULL THEN 'rejected'
                ELSE 'warehouse'
           END AS fate
    FROM {checked_lines}
    UNION ALL
    SELECT store_id, coalesce(line_item_total, 0), if(late, 'late', 'live') FROM {timed_lines}
)
SELECT store_id, count(*) FILTER (fate = 'live') AS live_lines,
       sum(if(fate = 'live', amount, 0))::DECIMAL(28, 2) AS live_amount,
       sum(if(fate = 'late', amount, 0))::DECIMAL(28, 2) AS late_amount,
       sum(if(fate = 'repeated', amount, 0))::DECIMAL(28, 2) AS repeated_amount,
       sum(if(fate = 'rejected', amount, 0))::DECIMAL(28, 2) AS rejected_amount,
       sum(if(fate = 'warehouse', amount, 0))::DECIMAL(28, 2) AS warehouse_amount
FROM fates
GROUP BY ALL
