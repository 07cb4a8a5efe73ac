SELECT store_id, store_name, count(*) AS bronze_lines, count(*) AS silver_lines,
       count(product_name) AS named_lines, sum(line_item_total)::DECIMAL(28, 2) AS silver_amount,
       window_end AS last_updated, total_sales AS last_minute_sales
FROM {silver_stream} AS silver LEFT JOIN {newest_minute_totals} AS live USING (store_name)
GROUP BY ALL
