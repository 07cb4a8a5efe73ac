WITH lines AS {checked_lines}
SELECT dimension, key_value, count(*) AS line_count,
       coalesce(sum(line_item_total), 0)::DECIMAL(28, 2) AS amount, min(sale_timestamp) AS first_sale
FROM (
    SELECT 'date' AS dimension, date_key::VARCHAR AS key_value, * FROM lines ANTI JOIN dim_date USING (date_key)
    UNION ALL SELECT 'store', store_id::VARCHAR, * FROM lines ANTI JOIN dim_stores USING (store_id)
    UNION ALL SELECT 'product', product_id::VARCHAR, * FROM lines ANTI JOIN dim_products USING (product_id)
    UNION ALL SELECT 'customer', customer_id, * FROM lines ANTI JOIN dim_customers USING (customer_id)
)
WHERE key_value IS NOT NULL
GROUP BY ALL
