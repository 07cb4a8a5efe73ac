SELECT category, count(*) AS fact_count, count(DISTINCT product_id) AS product_count,
       CASE WHEN bool_or(repriced) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM (
    SELECT category, product_id, unit_price > min(unit_price) OVER product AS repriced,
           ln(unit_price) - avg(ln(unit_price)) OVER product AS x,
           ln(quantity_sold) - avg(ln(quantity_sold)) OVER product AS y
    FROM fact_sales LEFT JOIN dim_products USING (product_id)
    WHERE quantity_sold > 0 AND unit_price > 0
    WINDOW product AS (PARTITION BY product_id)
)
GROUP BY category
