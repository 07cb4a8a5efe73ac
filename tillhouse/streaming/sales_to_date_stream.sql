WITH counted AS (
    SELECT * FROM (
        SELECT *, 1 AS source FROM fact_sales
        UNION ALL SELECT *, 2 FROM {least_facts}
        UNION ALL SELECT *, 3 FROM (WITH silver_sales AS {silver_stream} SELECT * FROM {least_facts}))
    QUALIFY source = min(source) OVER (PARTITION BY sale_id, product_id)
)
SELECT date_key, store_id, count(*) FILTER (source = 1) AS warehouse_lines, count(*) FILTER (source = 2) AS lake_lines,
       count(*) FILTER (source = 3) AS topic_lines, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS amount
FROM counted
GROUP BY ALL
