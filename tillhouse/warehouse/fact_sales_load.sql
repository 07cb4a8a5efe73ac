SELECT * FROM {valid_facts} ANTI JOIN fact_sales USING (sale_id, product_id)
