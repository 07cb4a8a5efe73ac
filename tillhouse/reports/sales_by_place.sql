SELECT CASE grouping(governorate, city, store_id)
            WHEN 0 THEN 'store' WHEN 1 THEN 'city' WHEN 3 THEN 'governorate' ELSE 'all'
       END AS place_level,
       governorate, city, store_id, store_name, count(DISTINCT sale_id) AS sale_count,
       sum(quantity_sold)::BIGINT AS units, sum(total_amount)::DECIMAL(28, 2) AS amount
FROM fact_sales LEFT JOIN dim_stores USING (store_id)
GROUP BY ROLLUP (governorate, city, (store_id, store_name))
HAVING count(*) > 0
