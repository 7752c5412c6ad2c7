SELECT 'negative_price' AS check_name, count(*) FILTER (WHERE price < 0) AS bad_rows FROM stg_order_items
UNION ALL SELECT 'negative_freight', count(*) FILTER (WHERE freight_value < 0) FROM stg_order_items
UNION ALL SELECT 'negative_payment', count(*) FILTER (WHERE payment_value < 0) FROM stg_order_payments
UNION ALL SELECT 'non_positive_installments', count(*) FILTER (WHERE payment_installments <= 0) FROM stg_order_payments
UNION ALL SELECT 'invalid_review_score', count(*) FILTER (WHERE review_score NOT BETWEEN 1 AND 5) FROM stg_order_reviews
UNION ALL SELECT 'negative_weight', count(*) FILTER (WHERE product_weight_g < 0) FROM stg_products
UNION ALL SELECT 'negative_length', count(*) FILTER (WHERE product_length_cm < 0) FROM stg_products
UNION ALL SELECT 'negative_height', count(*) FILTER (WHERE product_height_cm < 0) FROM stg_products
UNION ALL SELECT 'negative_width', count(*) FILTER (WHERE product_width_cm < 0) FROM stg_products
