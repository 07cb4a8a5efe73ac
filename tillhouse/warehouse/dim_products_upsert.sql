WITH winners AS (
    SELECT * FROM {valid_changes}
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT w.product_id, w.product_name, w.category,
       CASE WHEN p.product_id IS NULL THEN 'inserted'
            WHEN p.product_name IS DISTINCT FROM w.product_name OR p.category IS DISTINCT FROM w.category
                 THEN 'updated'
            ELSE 'unchanged'
       END AS merge_action
FROM winners w LEFT JOIN dim_products p ON p.product_id = w.product_id
UNION ALL
SELECT *, 'unchanged' FROM dim_products ANTI JOIN winners USING (product_id)
