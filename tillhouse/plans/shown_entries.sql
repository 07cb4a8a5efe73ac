SELECT store_name, TRY_CAST(total_sales_last_minute AS DECIMAL(28, 2)) AS total_sales, updated_at
FROM {timed_entries}
JOIN (SELECT DISTINCT store_name FROM dim_stores) ON metric_key = 'live_metrics:store:' || store_name
WHERE regexp_full_match(total_sales_last_minute, '-?\d{1,18}\.\d\d')
