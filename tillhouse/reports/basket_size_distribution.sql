SELECT basket_size, count(*) AS sale_count, sum(worth)::DECIMAL(28, 2) AS amount,
       sum(worth)::DOUBLE / count(*) AS mean_value,
       sum(count(*)) OVER (ORDER BY basket_size) / sum(count(*)) OVER () AS cumulative_share
FROM (SELECT count(*) AS basket_size, coalesce(sum(total_amount), 0) AS worth FROM fact_sales GROUP BY sale_id)
GROUP BY basket_size
