SELECT 'customers.customer_id' AS check_name, count(*) FILTER (WHERE customer_id IS NULL) AS bad_rows FROM stg_customers
UNION ALL SELECT 'customers.customer_unique_id', count(*) FILTER (WHERE customer_unique_id IS NULL) FROM stg_customers
UNION ALL SELECT 'orders.order_id', count(*) FILTER (WHERE order_id IS NULL) FROM stg_orders
UNION ALL SELECT 'orders.customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM stg_orders
UNION ALL SELECT 'order_items.order_id', count(*) FILTER (WHERE order_id IS NULL) FROM stg_order_items
UNION ALL SELECT 'order_items.product_id', count(*) FILTER (WHERE product_id IS NULL) FROM stg_order_items
UNION ALL SELECT 'order_items.seller_id', count(*) FILTER (WHERE seller_id IS NULL) FROM stg_order_items
UNION ALL SELECT 'products.product_id', count(*) FILTER (WHERE product_id IS NULL) FROM stg_products
UNION ALL SELECT 'sellers.seller_id', count(*) FILTER (WHERE seller_id IS NULL) FROM stg_sellers
UNION ALL SELECT 'payments.order_id', count(*) FILTER (WHERE order_id IS NULL) FROM stg_order_payments
UNION ALL SELECT 'reviews.order_id', count(*) FILTER (WHERE order_id IS NULL) FROM stg_order_reviews
