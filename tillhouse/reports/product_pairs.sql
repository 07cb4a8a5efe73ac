-- Every two products that share a basket, in both orders, with the baskets of the pair and of each.
WITH items AS (
    SELECT sale_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM fact_sales WHERE quantity_sold > 0
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS basket_count,
       a.baskets AS with_a, b.baskets AS with_b
FROM items a JOIN items b ON a.sale_id = b.sale_id AND a.product_id <> b.product_id
GROUP BY ALL
