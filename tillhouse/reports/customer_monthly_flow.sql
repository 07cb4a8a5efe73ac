WITH active AS (
    SELECT DISTINCT store_id, customer_id, month_start,
           min(month_start) OVER (PARTITION BY store_id, customer_id) AS first_month
    FROM {dated_facts} WHERE store_id IS NOT NULL AND customer_id IS NOT NULL
), expected AS (
    SELECT store_id, customer_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS was_active FROM active
)
SELECT store_id, month_start, count(*) FILTER (first_month = month_start) AS new_customers,
       count(first_month) FILTER (was_active) AS kept_customers,
       count(*) FILTER (first_month < month_start AND was_active IS NULL) AS returned_customers,
       count(*) FILTER (first_month IS NULL) AS lost_customers
FROM active FULL JOIN expected USING (store_id, customer_id, month_start)
WHERE month_start <= (SELECT max(month_start) FROM active)
GROUP BY store_id, month_start
