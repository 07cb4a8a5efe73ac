SELECT * FROM {fact_sales_load}
