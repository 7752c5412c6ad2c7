SELECT 'fact_order' AS object_name, count(*) AS row_count FROM fact_order
UNION ALL SELECT 'fact_order_item', count(*) FROM fact_order_item
UNION ALL SELECT 'fact_payment', count(*) FROM fact_payment
UNION ALL SELECT 'fact_review', count(*) FROM fact_review
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_seller', count(*) FROM dim_seller
UNION ALL SELECT 'dim_geolocation', count(*) FROM dim_geolocation
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_category', count(*) FROM dim_category
UNION ALL SELECT 'cond_order', count(*) FROM cond_order
UNION ALL SELECT 'cond_order_item', count(*) FROM cond_order_item
UNION ALL SELECT 'cond_customer', count(*) FROM cond_customer
UNION ALL SELECT 'cond_seller', count(*) FROM cond_seller
UNION ALL SELECT 'cond_product', count(*) FROM cond_product
UNION ALL SELECT 'cond_payment', count(*) FROM cond_payment
UNION ALL SELECT 'cond_review', count(*) FROM cond_review
