SELECT customer_id, join_date, count(DISTINCT sale_id) AS sale_count, sum(quantity_sold)::BIGINT AS units,
       sum(total_amount)::DECIMAL(28, 2) AS amount, count(DISTINCT store_id) AS store_count,
       min(full_date) AS first_purchase, max(full_date) AS last_purchase
FROM {wide_sales_export}
GROUP BY ALL
