SELECT date_trunc('minute', sale_timestamp) AS window_start,
       date_trunc('minute', sale_timestamp) + INTERVAL 1 MINUTE AS window_end,
       store_name, city, sum(line_item_total)::DECIMAL(28, 2) AS total_sales
FROM silver_sales
WHERE sale_timestamp IS NOT NULL
GROUP BY ALL
