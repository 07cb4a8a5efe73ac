SELECT * FROM product_changes
WHERE product_id IS NOT NULL AND changed_at IS NOT NULL
  AND coalesce(length(product_name), 0) <= 255 AND coalesce(length(category), 0) <= 100
