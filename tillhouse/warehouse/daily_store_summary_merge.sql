SELECT date_key, store_id, count(*) AS line_count, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS amount,
       CASE WHEN bool_and(loaded) THEN 'inserted' WHEN bool_or(loaded) THEN 'updated' ELSE 'unchanged' END
           AS merge_action
FROM (SELECT *, false AS loaded FROM fact_sales UNION ALL SELECT *, true FROM {fact_sales_load})
GROUP BY date_key, store_id
