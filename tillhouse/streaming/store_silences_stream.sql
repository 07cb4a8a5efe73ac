WITH signs AS (
    SELECT DISTINCT store_id, arrived_at FROM {message_sales} JOIN dim_stores USING (store_id)
), gaps AS (
    SELECT store_id, arrived_at AS silent_from,
           lead(arrived_at) OVER (PARTITION BY store_id ORDER BY arrived_at) AS silent_until,
           epoch_us(coalesce(silent_until, max(arrived_at) OVER ())) - epoch_us(arrived_at) AS micros
    FROM signs
)
SELECT store_id, silent_from, silent_until, micros // 1000000 AS silent_seconds
FROM gaps
WHERE micros > 30 * 60 * 1000000
