SELECT store_id, isodow(utc_time)::INT AS weekday_number, hour(utc_time)::INT AS hour_of_day,
       count(DISTINCT transaction_id) AS sale_count, count(DISTINCT date_key) AS day_count,
       coalesce(sum(line_item_total), 0)::DECIMAL(28, 2) AS amount
FROM {checked_lines}
WHERE place = 1 AND transaction_id IS NOT NULL AND sale_timestamp IS NOT NULL
GROUP BY ALL
