SELECT 'order_statuses' AS metric_name, count(DISTINCT order_status) AS distinct_values FROM shop_orders
UNION ALL SELECT 'orders_in_items', count(DISTINCT order_id) FROM order_items
UNION ALL SELECT 'products_in_items', count(DISTINCT product_id) FROM order_items
UNION ALL SELECT 'sellers_in_items', count(DISTINCT seller_id) FROM order_items
UNION ALL SELECT 'product_categories', count(DISTINCT product_category_name) FROM products
UNION ALL SELECT 'seller_states', count(DISTINCT seller_state) FROM sellers
UNION ALL SELECT 'payment_types', count(DISTINCT payment_type) FROM order_payments
UNION ALL SELECT 'customer_states', count(DISTINCT customer_state) FROM shoppers
