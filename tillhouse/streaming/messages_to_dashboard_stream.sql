WITH entries AS {newest_minute_totals}
SELECT scope, sum(total_sales)::DECIMAL(28, 2) AS total_sales, count(*) AS active_stores,
       max(window_end) AS last_updated, first(store_name ORDER BY total_sales DESC, store_name) AS top_store
FROM (
    SELECT 'all' AS scope, * FROM entries
    UNION ALL
    SELECT 'fresh', * FROM entries WHERE window_end + INTERVAL 10 MINUTE >= (SELECT max(window_end) FROM entries)
)
GROUP BY scope
