WITH given AS (
    SELECT 'dim_stores' AS table_name,
           coalesce(length(store_name) > 255 OR length(city) > 255 OR length(governorate) > 100, false) AS refused
    FROM dim_stores
    UNION ALL
    SELECT 'dim_products', coalesce(length(product_name) > 255 OR length(category) > 100, false) FROM dim_products
), declared (table_name, column_names, key_columns) AS (
    VALUES ('dim_stores', 'store_id,store_name,city,governorate', 'store_id'),
           ('dim_products', 'product_id,product_name,category', 'product_id'),
           ('dim_customers', 'customer_id,join_date', 'customer_id'),
           ('dim_date', 'date_key,full_date,day_of_week,month,year', 'date_key'),
           ('fact_sales', 'sale_id,date_key,store_id,product_id,customer_id,quantity_sold,unit_price,total_amount',
            'sale_id,product_id')
)
SELECT table_name, column_names, key_columns,
       count(*) FILTER (NOT refused) AS row_count, count(*) FILTER (refused) AS rejected_rows
FROM declared LEFT JOIN given USING (table_name)
GROUP BY ALL
