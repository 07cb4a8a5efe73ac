WITH totals AS (
    SELECT *, lead(window_end, 1, TIMESTAMPTZ 'infinity')
                  OVER (PARTITION BY store_name ORDER BY window_end) AS replaced_at
    FROM {named_minute_totals}
)
SELECT m.window_end, (sum(total_sales) FILTER (t.window_end = m.window_end))::DECIMAL(28, 2) AS minute_sales,
       count(*) FILTER (t.window_end = m.window_end) AS minute_stores,
       sum(total_sales)::DECIMAL(28, 2) AS shown_sales, count(*) AS shown_stores
FROM (SELECT DISTINCT window_end FROM totals) AS m
JOIN totals t ON t.window_end <= m.window_end AND m.window_end < t.replaced_at
GROUP BY m.window_end
