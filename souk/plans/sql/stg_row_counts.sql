SELECT 'stg_orders' AS table_name, count(*) AS row_count FROM stg_orders
UNION ALL SELECT 'stg_order_items', count(*) FROM stg_order_items
UNION ALL SELECT 'stg_order_payments', count(*) FROM stg_order_payments
UNION ALL SELECT 'stg_order_reviews', count(*) FROM stg_order_reviews
UNION ALL SELECT 'stg_customers', count(*) FROM stg_customers
UNION ALL SELECT 'stg_products', count(*) FROM stg_products
UNION ALL SELECT 'stg_sellers', count(*) FROM stg_sellers
UNION ALL SELECT 'stg_geolocation', count(*) FROM stg_geolocation
UNION ALL SELECT 'stg_category_translation', count(*) FROM stg_category_translation
