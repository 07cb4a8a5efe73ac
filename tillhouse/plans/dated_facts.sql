SELECT fact_sales.*, coalesce(total_amount, 0) AS amount, full_date,
       date_trunc('month', full_date)::DATE AS month_start
FROM fact_sales JOIN dim_date USING (date_key)
WHERE full_date IS NOT NULL
