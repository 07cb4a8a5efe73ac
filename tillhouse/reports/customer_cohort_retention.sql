WITH facts AS (
    SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month
    FROM {dated_facts} WHERE customer_id IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention,
       sum(amount)::DECIMAL(28, 2) AS amount
FROM facts
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM facts GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, month_start, cohort_size
