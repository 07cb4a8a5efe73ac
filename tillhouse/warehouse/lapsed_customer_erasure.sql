WITH in_use AS (
    SELECT customer_id FROM dim_customers WHERE join_date >= '2025-01-01'
    UNION SELECT customer_id FROM {dated_facts} WHERE full_date >= '2025-01-01'
    UNION SELECT customer_id FROM silver_sales WHERE sale_timestamp >= '2025-01-01 00:00:00Z'
), given AS (
    SELECT 'silver_sales' AS table_name, customer_id AS card, line_item_total AS amount FROM silver_sales
    UNION ALL SELECT 'fact_sales', customer_id, total_amount FROM fact_sales
    UNION ALL SELECT 'dim_customers', customer_id, 0 FROM dim_customers SEMI JOIN in_use USING (customer_id)
)
SELECT table_name, customer_id, count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM given LEFT JOIN in_use ON card = customer_id
GROUP BY ALL
