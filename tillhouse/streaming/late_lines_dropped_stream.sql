WITH lines AS (
    SELECT *, date_trunc('minute', sale_timestamp) AS window_start,
           (arrived_at >= TIMESTAMPTZ '2025-03-31 12:30:00Z')::INT
               + (arrived_at >= TIMESTAMPTZ '2025-03-31 18:00:00Z')::INT AS delivery
    FROM {message_lines} LEFT JOIN dim_stores USING (store_id)
    WHERE sale_timestamp IS NOT NULL
), timed AS (
    SELECT *, coalesce(window_start + INTERVAL 11 MINUTE
                       > (SELECT max(e.sale_timestamp) FROM lines e WHERE e.delivery < l.delivery), true) AS on_time
    FROM lines l
)
SELECT window_start, store_name, city, count(*) AS bronze_lines, count(*) FILTER (on_time) AS counted_lines,
       (sum(line_item_total) FILTER (on_time))::DECIMAL(28, 2) AS total_sales
FROM timed
GROUP BY ALL
