WITH lines AS (
    SELECT *, date_trunc('minute', arrived_at) AS batch FROM {message_lines} WHERE sale_timestamp IS NOT NULL
), clock AS (
    SELECT batch,
           max(max(sale_timestamp)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM lines
    GROUP BY batch
), timed AS (
    SELECT *, date_trunc('minute', sale_timestamp) + to_minutes(1 + allowed_minutes) <= newest AS late
    FROM (SELECT *, unnest([1, 10, 60]) AS allowed_minutes FROM lines JOIN clock USING (batch))
)
SELECT allowed_minutes, store_id, count(*) AS line_count, count(*) FILTER (late) AS late_lines,
       coalesce(sum(line_item_total) FILTER (late), 0)::DECIMAL(28, 2) AS late_amount
FROM timed
GROUP BY ALL
