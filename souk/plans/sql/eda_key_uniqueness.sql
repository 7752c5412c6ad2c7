SELECT 'orders.order_id' AS key_name, count(*) AS total_rows, count(DISTINCT CASE WHEN order_id IS NOT NULL THEN order_id END) AS distinct_keys, count(*) - count(DISTINCT CASE WHEN order_id IS NOT NULL THEN order_id END) AS duplicate_excess_rows FROM shop_orders
UNION ALL SELECT 'order_items.order_id+order_item_id' AS key_name, count(*) AS total_rows, count(DISTINCT CASE WHEN order_id IS NOT NULL AND order_item_id IS NOT NULL THEN (order_id, order_item_id) END) AS distinct_keys, count(*) - count(DISTINCT CASE WHEN order_id IS NOT NULL AND order_item_id IS NOT NULL THEN (order_id, order_item_id) END) AS duplicate_excess_rows FROM order_items
UNION ALL SELECT 'payments.order_id+payment_sequential' AS key_name, count(*) AS total_rows, count(DISTINCT CASE WHEN order_id IS NOT NULL AND payment_sequential IS NOT NULL THEN (order_id, payment_sequential) END) AS distinct_keys, count(*) - count(DISTINCT CASE WHEN order_id IS NOT NULL AND payment_sequential IS NOT NULL THEN (order_id, payment_sequential) END) AS duplicate_excess_rows FROM order_payments
UNION ALL SELECT 'reviews.review_id' AS key_name, count(*) AS total_rows, count(DISTINCT CASE WHEN review_id IS NOT NULL THEN review_id END) AS distinct_keys, count(*) - count(DISTINCT CASE WHEN review_id IS NOT NULL THEN review_id END) AS duplicate_excess_rows FROM order_reviews
UNION ALL SELECT 'reviews.order_id+review_id' AS key_name, count(*) AS total_rows, count(DISTINCT CASE WHEN order_id IS NOT NULL AND review_id IS NOT NULL THEN (order_id, review_id) END) AS distinct_keys, count(*) - count(DISTINCT CASE WHEN order_id IS NOT NULL AND review_id IS NOT NULL THEN (order_id, review_id) END) AS duplicate_excess_rows FROM order_reviews
UNION ALL SELECT 'customers.customer_id' AS key_name, count(*) AS total_rows, count(DISTINCT CASE WHEN customer_id IS NOT NULL THEN customer_id END) AS distinct_keys, count(*) - count(DISTINCT CASE WHEN customer_id IS NOT NULL THEN customer_id END) AS duplicate_excess_rows FROM shoppers
UNION ALL SELECT 'customers.customer_unique_id' AS key_name, count(*) AS total_rows, count(DISTINCT CASE WHEN customer_unique_id IS NOT NULL THEN customer_unique_id END) AS distinct_keys, count(*) - count(DISTINCT CASE WHEN customer_unique_id IS NOT NULL THEN customer_unique_id END) AS duplicate_excess_rows FROM shoppers
UNION ALL SELECT 'products.product_id' AS key_name, count(*) AS total_rows, count(DISTINCT CASE WHEN product_id IS NOT NULL THEN product_id END) AS distinct_keys, count(*) - count(DISTINCT CASE WHEN product_id IS NOT NULL THEN product_id END) AS duplicate_excess_rows FROM products
UNION ALL SELECT 'sellers.seller_id' AS key_name, count(*) AS total_rows, count(DISTINCT CASE WHEN seller_id IS NOT NULL THEN seller_id END) AS distinct_keys, count(*) - count(DISTINCT CASE WHEN seller_id IS NOT NULL THEN seller_id END) AS duplicate_excess_rows FROM sellers
UNION ALL SELECT 'translation.column1' AS key_name, count(*) AS total_rows, count(DISTINCT CASE WHEN column1 IS NOT NULL THEN column1 END) AS distinct_keys, count(*) - count(DISTINCT CASE WHEN column1 IS NOT NULL THEN column1 END) AS duplicate_excess_rows FROM category_translation
