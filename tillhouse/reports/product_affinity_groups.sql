WITH RECURSIVE links AS (
    SELECT product_a, product_b FROM {product_pairs}
    WHERE basket_count >= 3 AND basket_count * 10 >= greatest(with_a, with_b)
), reach (product_id, reached) AS (
    SELECT product_id, product_id FROM fact_sales WHERE quantity_sold > 0
    UNION
    SELECT product_b, reached FROM reach JOIN links ON product_a = product_id WHERE reached < product_b
)
SELECT product_id, min(reached) AS group_id, count(*) OVER (PARTITION BY min(reached)) AS group_size,
       (SELECT count(*) FROM links WHERE product_a = product_id) AS link_count
FROM reach
GROUP BY product_id
