SELECT DISTINCT customer_id, DATE '2025-04-02' AS join_date
FROM {silver_dedup} ANTI JOIN dim_customers USING (customer_id)
WHERE length(customer_id) <= 255
