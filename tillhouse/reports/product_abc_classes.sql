WITH revenue AS (
    SELECT product_id, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS amount
    FROM dim_products LEFT JOIN fact_sales USING (product_id)
    GROUP BY product_id
), earners AS (
    SELECT *, row_number() OVER best AS product_rank, sum(amount) OVER best AS reached, sum(amount) OVER () AS whole
    FROM revenue WHERE amount > 0
    WINDOW best AS (ORDER BY amount DESC, product_id)
)
SELECT product_id, amount, product_rank, reached::DOUBLE / whole::DOUBLE AS cumulative_share,
       CASE WHEN (reached - amount) * 100 < whole * 80 THEN 'A'
            WHEN (reached - amount) * 100 < whole * 95 THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM earners
UNION ALL
SELECT product_id, amount, NULL, NULL, 'none' FROM revenue WHERE amount <= 0
