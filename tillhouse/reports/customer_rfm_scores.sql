SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY sale_count) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_id, (max(max(full_date)) OVER () - max(full_date))::INT AS recency_days,
           count(DISTINCT sale_id) AS sale_count, sum(amount)::DECIMAL(28, 2) AS amount
    FROM {dated_facts} WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
