WITH RECURSIVE items AS (
    SELECT sale_id, product_id, (SELECT count(DISTINCT sale_id) FROM fact_sales WHERE quantity_sold > 0) AS n
    FROM fact_sales WHERE quantity_sold > 0
), holdings AS (
    SELECT sale_id, [product_id] AS ids, n FROM items
    QUALIFY count(*) OVER (PARTITION BY product_id) * 2000 >= greatest(n, 5 * 2000)
    UNION ALL
    SELECT h.sale_id, list_append(ids, product_id), h.n
    FROM holdings h JOIN items i ON i.sale_id = h.sale_id AND product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) * 2000 >= greatest(h.n, 5 * 2000)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS basket_count,
       count(*) / n AS support
FROM holdings
GROUP BY ids, n
