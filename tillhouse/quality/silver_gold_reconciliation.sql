SELECT CASE WHEN g.sale_id IS NULL THEN s.date_key ELSE g.date_key END AS date_key,
       CASE WHEN g.sale_id IS NULL THEN 'only_silver'
            WHEN s.transaction_id IS NULL THEN 'only_gold'
            WHEN (s.date_key, s.store_id, s.customer_id, s.quantity, s.unit_price, s.line_item_total)
                 IS NOT DISTINCT FROM
                 (g.date_key, g.store_id, g.customer_id, g.quantity_sold, g.unit_price, g.total_amount) THEN 'equal'
            ELSE 'different'
       END AS status,
       count(*) AS line_count, coalesce(sum(s.line_item_total), 0)::DECIMAL(28, 2) AS silver_amount,
       coalesce(sum(g.total_amount), 0)::DECIMAL(28, 2) AS gold_amount
FROM (SELECT * FROM {checked_lines} WHERE place = 1 AND flaw IS DISTINCT FROM 'null_key') AS s
FULL JOIN fact_sales g ON g.sale_id = s.transaction_id AND g.product_id = s.product_id
GROUP BY 1, 2
