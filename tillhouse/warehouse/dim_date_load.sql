SELECT DISTINCT date_key, utc_time::DATE AS full_date, dayname(utc_time) AS day_of_week,
       monthname(utc_time) AS month, year(utc_time)::INT AS year
FROM {checked_lines} ANTI JOIN dim_date USING (date_key)
WHERE place = 1 AND utc_time IS NOT NULL
