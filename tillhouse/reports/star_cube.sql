SELECT grouping(governorate, category, year)::INT AS rolled_up, governorate, category, year,
       count(DISTINCT sale_id) AS sale_count, sum(quantity_sold)::BIGINT AS units,
       sum(total_amount)::DECIMAL(28, 2) AS amount
FROM {wide_sales_export}
GROUP BY CUBE (governorate, category, year)
HAVING count(*) > 0
