SELECT timezone('UTC', sale_timestamp)::DATE AS sale_date, count(*) AS line_count,
       count(DISTINCT transaction_id) AS sale_count, sum(line_item_total)::DECIMAL(28, 2) AS amount,
       min(sale_timestamp) AS first_sale, max(sale_timestamp) AS last_sale
FROM silver_sales
GROUP BY ALL
