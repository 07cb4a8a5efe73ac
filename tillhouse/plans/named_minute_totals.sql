-- Sales per store name and minute, of the lines that can show on the dashboard.
SELECT store_name, date_trunc('minute', sale_timestamp) + INTERVAL 1 MINUTE AS window_end,
       sum(line_item_total)::DECIMAL(28, 2) AS total_sales
FROM {silver_stream}
WHERE sale_timestamp IS NOT NULL AND line_item_total IS NOT NULL AND store_name <> ''
GROUP BY ALL
