SELECT DISTINCT table_name, first_key, second_key, reason FROM (
    SELECT 'order_items' AS table_name, order_id AS first_key, CAST(order_item_id AS VARCHAR) AS second_key, 'invalid_price' AS reason FROM order_items WHERE price <= 0
    UNION ALL SELECT 'order_items', order_id, CAST(order_item_id AS VARCHAR), 'invalid_freight' FROM order_items WHERE freight_value < 0
    UNION ALL SELECT 'order_payments', order_id, CAST(payment_sequential AS VARCHAR), 'invalid_payment' FROM order_payments WHERE payment_value < 0
    UNION ALL SELECT 'order_payments', order_id, CAST(payment_sequential AS VARCHAR), 'invalid_installments' FROM order_payments WHERE payment_installments <= 0
    UNION ALL SELECT 'order_reviews', review_id, order_id, 'invalid_review_score' FROM order_reviews WHERE review_score NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'order_reviews', review_id, order_id, 'unreadable_date' FROM order_reviews
        WHERE (trim(review_creation_date, ' ') <> '' AND (NOT regexp_full_match(trim(review_creation_date, ' '), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') OR try_cast(trim(review_creation_date, ' ') AS TIMESTAMP) IS NULL))
           OR (trim(review_answer_timestamp, ' ') <> '' AND (NOT regexp_full_match(trim(review_answer_timestamp, ' '), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') OR try_cast(trim(review_answer_timestamp, ' ') AS TIMESTAMP) IS NULL))
    UNION ALL SELECT 'shoppers', customer_id, NULL, 'unreadable_zip' FROM shoppers WHERE trim(customer_zip_code_prefix, ' ') <> '' AND NOT regexp_full_match(trim(customer_zip_code_prefix, ' '), '[0-9]+')
    UNION ALL SELECT 'sellers', seller_id, NULL, 'unreadable_zip' FROM sellers WHERE trim(seller_zip_code_prefix, ' ') <> '' AND NOT regexp_full_match(trim(seller_zip_code_prefix, ' '), '[0-9]+')
    UNION ALL SELECT 'products', product_id, NULL, 'invalid_dimensions' FROM products WHERE product_weight_g < 0 OR product_length_cm < 0 OR product_height_cm < 0 OR product_width_cm < 0
    UNION ALL SELECT 'shop_orders', order_id, NULL, 'invalid_chronology' FROM shop_orders
        WHERE order_approved_at < order_purchase_timestamp OR order_delivered_carrier_date < order_purchase_timestamp
           OR order_delivered_customer_date < order_purchase_timestamp OR order_delivered_customer_date < order_delivered_carrier_date
)
