WITH links AS (
    SELECT 'date' AS dimension, sale_id, f.date_key::VARCHAR AS wanted, d.date_key::VARCHAR AS stored
    FROM fact_sales f FULL JOIN dim_date d ON f.date_key = d.date_key
    UNION ALL
    SELECT 'store', sale_id, f.store_id::VARCHAR, d.store_id::VARCHAR
    FROM fact_sales f FULL JOIN dim_stores d ON f.store_id = d.store_id
    UNION ALL
    SELECT 'product', sale_id, f.product_id::VARCHAR, d.product_id::VARCHAR
    FROM fact_sales f FULL JOIN dim_products d ON f.product_id = d.product_id
    UNION ALL
    SELECT 'customer', sale_id, f.customer_id, d.customer_id
    FROM fact_sales f FULL JOIN dim_customers d ON f.customer_id = d.customer_id
)
SELECT dimension, count(sale_id) FILTER (stored IS NOT NULL) AS matched_facts,
       count(sale_id) FILTER (wanted IS NULL) AS null_facts, count(wanted) FILTER (stored IS NULL) AS dangling_facts,
       count(DISTINCT stored) AS dimension_rows, count(stored) FILTER (sale_id IS NULL) AS unused_rows
FROM (SELECT unnest(['date', 'store', 'product', 'customer']) AS dimension) LEFT JOIN links USING (dimension)
GROUP BY dimension
