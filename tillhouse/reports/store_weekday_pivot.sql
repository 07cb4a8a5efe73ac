SELECT store_id, store_name,
       coalesce(sum(amount) FILTER (isodow(full_date) = 1), 0)::DECIMAL(28, 2) AS monday,
       coalesce(sum(amount) FILTER (isodow(full_date) = 2), 0)::DECIMAL(28, 2) AS tuesday,
       coalesce(sum(amount) FILTER (isodow(full_date) = 3), 0)::DECIMAL(28, 2) AS wednesday,
       coalesce(sum(amount) FILTER (isodow(full_date) = 4), 0)::DECIMAL(28, 2) AS thursday,
       coalesce(sum(amount) FILTER (isodow(full_date) = 5), 0)::DECIMAL(28, 2) AS friday,
       coalesce(sum(amount) FILTER (isodow(full_date) = 6), 0)::DECIMAL(28, 2) AS saturday,
       coalesce(sum(amount) FILTER (isodow(full_date) = 7), 0)::DECIMAL(28, 2) AS sunday,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS all_days
FROM dim_stores LEFT JOIN {dated_facts} USING (store_id)
GROUP BY ALL
