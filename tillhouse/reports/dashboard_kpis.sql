SELECT total AS total_sales,
       CASE WHEN total < 0 THEN '-' ELSE '' END || format('{:,}', trunc(abs(total))::HUGEINT)
           || right(total::VARCHAR, 3) AS total_sales_text,
       active_stores, coalesce(strftime(newest, '%H:%M:%S'), 'N/A') AS last_update
FROM (
    SELECT sum(total_sales)::DECIMAL(28, 2) AS total, count(*) AS active_stores, max(updated_at) AS newest
    FROM {shown_entries}
)
WHERE active_stores > 0
