SELECT metric_key, last_updated, total_sales_last_minute
FROM (
    SELECT *, false AS streamed FROM {timed_entries}
    UNION ALL
    SELECT 'live_metrics:store:' || store_name, strftime(timezone('UTC', window_end), '%Y-%m-%d %H:%M:%S'),
           total_sales::VARCHAR, timezone('UTC', window_end), true
    FROM {newest_minute_totals}
)
QUALIFY row_number() OVER (PARTITION BY metric_key ORDER BY updated_at DESC NULLS LAST, streamed DESC) = 1
