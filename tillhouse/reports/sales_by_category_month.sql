SELECT *, amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY year, month), 0)::DOUBLE AS month_share
FROM (
    SELECT year, month, category, count(DISTINCT sale_id) AS sale_count, sum(quantity_sold)::BIGINT AS units,
           sum(total_amount)::DECIMAL(28, 2) AS amount
    FROM {wide_sales_export}
    GROUP BY ALL
)
