SELECT sale_date, count(*) AS line_count, count(*) FILTER (no_key) AS missing_key,
       count(*) FILTER (no_name) AS unnamed, count(*) FILTER (no_measure) AS missing_measure,
       count(*) FILTER (too_small) AS not_positive, count(*) FILTER (too_large) AS over_limit,
       avg(((no_key OR no_name OR no_measure OR too_small OR too_large) IS NOT TRUE)::INT) AS clean_share,
       count(*) - count(DISTINCT line) AS extra_copies
FROM (
    SELECT line, timezone('UTC', sale_timestamp)::DATE AS sale_date,
           transaction_id IS NULL OR product_id IS NULL AS no_key,
           coalesce(store_name, '') = '' OR coalesce(product_name, '') = '' AS no_name,
           quantity IS NULL OR unit_price IS NULL OR line_item_total IS NULL AS no_measure,
           quantity <= 0 OR unit_price <= 0 AS too_small,
           length(transaction_id) > 255 OR length(customer_id) > 255 OR abs(line_item_total) >= 100000000 AS too_large
    FROM silver_sales AS line
)
GROUP BY sale_date
