WITH sold AS (SELECT * FROM {dated_facts} WHERE store_id IS NOT NULL AND quantity_sold > 0)
SELECT store_id, product_id, count(DISTINCT full_date) AS selling_days, max(full_date) AS last_sold,
       (max(full_date) - min(full_date)) / (count(DISTINCT full_date) - 1) AS mean_gap_days,
       (today - max(full_date))::INT AS idle_days
FROM (SELECT *, max(full_date) OVER () AS today FROM sold)
GROUP BY store_id, product_id, today
HAVING selling_days >= 3 AND idle_days * (selling_days - 1) > 3 * (max(full_date) - min(full_date))
