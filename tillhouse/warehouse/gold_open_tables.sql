WITH loaded AS (FROM fact_sales UNION ALL FROM {gold_continuous_load_stream}),
outside AS (FROM loaded WHERE date_key IS NULL OR date_key NOT BETWEEN 20250201 AND 20250228),
restated AS (
    FROM outside UNION ALL
    FROM {least_facts} ANTI JOIN outside USING (sale_id, product_id) WHERE date_key BETWEEN 20250201 AND 20250228
)
SELECT stage, date_key, governorate, count(*) AS fact_count, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS amount
FROM (SELECT 'given' AS stage, * FROM fact_sales
      UNION ALL SELECT 'loaded', * FROM loaded
      UNION ALL SELECT 'restated', * FROM restated)
LEFT JOIN dim_stores USING (store_id)
GROUP BY ALL
