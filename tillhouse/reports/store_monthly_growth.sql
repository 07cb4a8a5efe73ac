WITH months AS (
    SELECT store_id, month_start, sum(amount)::DECIMAL(28, 2) AS amount
    FROM {dated_facts} WHERE store_id IS NOT NULL GROUP BY ALL
)
SELECT m.*, p.amount AS previous_month, y.amount AS previous_year,
       CASE WHEN p.amount > 0 THEN (m.amount - p.amount)::DOUBLE / p.amount::DOUBLE END AS month_growth,
       CASE WHEN y.amount > 0 THEN (m.amount - y.amount)::DOUBLE / y.amount::DOUBLE END AS year_growth
FROM months m
LEFT JOIN months p ON p.store_id = m.store_id AND p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.store_id = m.store_id AND y.month_start = m.month_start - INTERVAL 12 MONTH
