WITH weeks AS (
    SELECT product_id, week, first(unit_price ORDER BY facts DESC, unit_price) AS price
    FROM (
        SELECT product_id, date_trunc('week', full_date)::DATE AS week, unit_price, count(*) AS facts
        FROM {dated_facts} WHERE unit_price > 0 GROUP BY ALL
    )
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY week)
              - row_number() OVER (PARTITION BY product_id, price ORDER BY week) AS run
    FROM weeks
)
SELECT product_id, min(week) AS first_week, max(week) AS last_week, price, count(*) AS week_count,
       lag(price) OVER (PARTITION BY product_id ORDER BY min(week)) AS previous_price
FROM runs
GROUP BY product_id, price, run
