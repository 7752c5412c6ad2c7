SELECT 'invalid_price' AS check_name, count(*) FILTER (WHERE price <= 0) AS bad_rows FROM order_items
UNION ALL SELECT 'invalid_freight', count(*) FILTER (WHERE freight_value < 0) FROM order_items
UNION ALL SELECT 'invalid_payment', count(*) FILTER (WHERE payment_value < 0) FROM order_payments
UNION ALL SELECT 'invalid_installments', count(*) FILTER (WHERE payment_installments <= 0) FROM order_payments
UNION ALL SELECT 'invalid_review_score', count(*) FILTER (WHERE review_score NOT BETWEEN 1 AND 5) FROM order_reviews
UNION ALL SELECT 'invalid_dimensions', count(*) FILTER (WHERE product_weight_g < 0 OR product_length_cm < 0 OR product_height_cm < 0 OR product_width_cm < 0) FROM products
UNION ALL SELECT 'invalid_chronology', count(*) FILTER (WHERE order_approved_at < order_purchase_timestamp OR order_delivered_carrier_date < order_purchase_timestamp
    OR order_delivered_customer_date < order_purchase_timestamp OR order_delivered_customer_date < order_delivered_carrier_date) FROM shop_orders
UNION ALL SELECT 'delivered_late', count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) FROM shop_orders
