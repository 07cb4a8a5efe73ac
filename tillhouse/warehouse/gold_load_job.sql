SELECT date_key, full_date, count(*) AS fact_count, count(join_date) AS new_customer_facts,
       coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS amount
FROM (SELECT * FROM fact_sales UNION ALL SELECT * FROM {fact_sales_load}) AS facts
LEFT JOIN (SELECT * FROM dim_date UNION ALL SELECT * FROM {dim_date_load}) AS dates USING (date_key)
LEFT JOIN {dim_customers_load} AS new_customers USING (customer_id)
GROUP BY ALL
