SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, category, count(*) AS line_count,
       sum(quantity)::BIGINT AS units, sum(line_item_total)::DECIMAL(28, 2) AS amount
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, sale_timestamp) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM {silver_stream}
    WHERE sale_timestamp IS NOT NULL
)
GROUP BY ALL
