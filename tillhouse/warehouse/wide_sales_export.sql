SELECT *
FROM fact_sales
LEFT JOIN dim_date USING (date_key)
LEFT JOIN dim_stores USING (store_id)
LEFT JOIN dim_products USING (product_id)
LEFT JOIN dim_customers USING (customer_id)
