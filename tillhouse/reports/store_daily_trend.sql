WITH grid AS (
    SELECT store_id, unnest((SELECT list(DISTINCT full_date) FROM dim_date WHERE full_date IS NOT NULL)) AS full_date
    FROM dim_stores
), days AS (
    SELECT store_id, full_date, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
    FROM grid LEFT JOIN {dated_facts} USING (store_id, full_date)
    GROUP BY ALL
)
SELECT *,
       sum(amount) OVER (PARTITION BY store_id ORDER BY full_date RANGE INTERVAL 6 DAY PRECEDING)::DECIMAL(28, 2)
           AS amount_7_days,
       sum(amount) OVER (PARTITION BY store_id, date_trunc('month', full_date) ORDER BY full_date)::DECIMAL(28, 2)
           AS month_to_date
FROM days
