SELECT * FROM {valid_facts} AS fresh
ANTI JOIN (
    SELECT sale_id, product_id FROM fact_sales WHERE date_key IS NULL OR date_key NOT BETWEEN 20250201 AND 20250228
) AS outside USING (sale_id, product_id)
WHERE date_key BETWEEN 20250201 AND 20250228
