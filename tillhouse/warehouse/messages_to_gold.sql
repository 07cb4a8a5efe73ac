WITH silver_sales AS {silver_stream}
SELECT * FROM {fact_sales_load}
