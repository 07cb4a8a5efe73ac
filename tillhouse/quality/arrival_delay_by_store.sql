SELECT store_id, n AS message_count, delays[(n * 50 + 99) // 100] AS p50_us, delays[(n * 95 + 99) // 100] AS p95_us,
       delays[(n * 99 + 99) // 100] AS p99_us, delays[n] AS max_us, ahead_count, over_ten_minutes
FROM (
    SELECT store_id, count(*) AS n, list(delay ORDER BY delay) AS delays,
           count(*) FILTER (delay < 0) AS ahead_count, count(*) FILTER (delay > 600000000) AS over_ten_minutes
    FROM (SELECT store_id, epoch_us(arrived_at) - epoch_us(sale_timestamp) AS delay FROM {message_sales})
    WHERE delay IS NOT NULL
    GROUP BY store_id
)
