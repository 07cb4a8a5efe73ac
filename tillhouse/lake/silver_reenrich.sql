SELECT l.* REPLACE (
           CASE WHEN s.store_id IS NULL THEN l.store_name ELSE s.store_name END AS store_name,
           CASE WHEN s.store_id IS NULL THEN l.city ELSE s.city END AS city,
           CASE WHEN p.product_id IS NULL THEN l.product_name ELSE p.product_name END AS product_name,
           CASE WHEN p.product_id IS NULL THEN l.category ELSE p.category END AS category
       ),
       s.store_id IS NOT NULL
           AND (s.store_name IS DISTINCT FROM l.store_name OR s.city IS DISTINCT FROM l.city) AS store_changed,
       p.product_id IS NOT NULL
           AND (p.product_name IS DISTINCT FROM l.product_name OR p.category IS DISTINCT FROM l.category)
           AS product_changed
FROM silver_sales l
LEFT JOIN dim_stores s ON s.store_id = l.store_id
LEFT JOIN dim_products p ON p.product_id = l.product_id
WHERE store_changed OR product_changed
