WITH spellings AS (
    SELECT customer_id, count(*) AS fact_count, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS amount,
           translate(customer_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ -', 'abcdefghijklmnopqrstuvwxyz') AS card
    FROM fact_sales
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id,
       first(customer_id) OVER (PARTITION BY card ORDER BY fact_count DESC, customer_id) AS main_spelling,
       count(*) OVER (PARTITION BY card) AS spellings, fact_count, amount
FROM spellings
QUALIFY count(*) OVER (PARTITION BY card) > 1
