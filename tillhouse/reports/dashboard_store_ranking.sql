SELECT row_number() OVER (ORDER BY total_sales DESC, store_name) AS store_rank, store_name, total_sales,
       timezone('UTC', updated_at) AS last_updated
FROM {shown_entries}
