WITH totals AS (
    SELECT trigger_time, window_start, window_start + INTERVAL 1 MINUTE AS window_end, store_name, city,
           (sum(amount) OVER (PARTITION BY window_start, store_name, city ORDER BY trigger_time))::DECIMAL(28, 2)
               AS total_sales
    FROM (SELECT trigger_time, date_trunc('minute', sale_timestamp) AS window_start, store_name, city,
                 sum(line_item_total) AS amount
          FROM {timed_lines} WHERE NOT late GROUP BY ALL)
)
SELECT *, lag(total_sales) OVER history AS previous_total FROM totals
WINDOW history AS (PARTITION BY window_start, store_name, city ORDER BY trigger_time)
QUALIFY row_number() OVER history = 1 OR total_sales IS DISTINCT FROM previous_total
