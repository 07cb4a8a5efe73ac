SELECT product_a, product_b, basket_count, basket_count / n AS support, basket_count / with_a AS confidence_a_to_b,
       basket_count / with_b AS confidence_b_to_a, basket_count::DOUBLE * n / (with_a::DOUBLE * with_b) AS lift
FROM (SELECT *, (SELECT count(DISTINCT sale_id) FROM fact_sales WHERE quantity_sold > 0) AS n FROM {product_pairs})
WHERE product_a < product_b AND basket_count >= 5
