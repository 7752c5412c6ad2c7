SELECT 'dim_customer.customer_id longer than 100' AS check_name, count(*) AS bad_rows FROM dim_customer WHERE length(customer_id) > 100
UNION ALL SELECT 'dim_customer.customer_id NULL', count(*) FROM dim_customer WHERE customer_id IS NULL
UNION ALL SELECT 'dim_customer.customer_unique_id longer than 100', count(*) FROM dim_customer WHERE length(customer_unique_id) > 100
UNION ALL SELECT 'dim_customer.customer_city longer than 150', count(*) FROM dim_customer WHERE length(customer_city) > 150
UNION ALL SELECT 'dim_customer.customer_state longer than 10', count(*) FROM dim_customer WHERE length(customer_state) > 10
UNION ALL SELECT 'dim_category.product_category_name longer than 150', count(*) FROM dim_category WHERE length(product_category_name) > 150
UNION ALL SELECT 'dim_category.product_category_name NULL', count(*) FROM dim_category WHERE product_category_name IS NULL
UNION ALL SELECT 'dim_category.product_category_name_english longer than 150', count(*) FROM dim_category WHERE length(product_category_name_english) > 150
UNION ALL SELECT 'dim_product.product_id longer than 100', count(*) FROM dim_product WHERE length(product_id) > 100
UNION ALL SELECT 'dim_product.product_id NULL', count(*) FROM dim_product WHERE product_id IS NULL
UNION ALL SELECT 'dim_product.product_category_name longer than 150', count(*) FROM dim_product WHERE length(product_category_name) > 150
UNION ALL SELECT 'dim_product.product_category_name_english longer than 150', count(*) FROM dim_product WHERE length(product_category_name_english) > 150
UNION ALL SELECT 'dim_seller.seller_id longer than 100', count(*) FROM dim_seller WHERE length(seller_id) > 100
UNION ALL SELECT 'dim_seller.seller_id NULL', count(*) FROM dim_seller WHERE seller_id IS NULL
UNION ALL SELECT 'dim_seller.seller_city longer than 150', count(*) FROM dim_seller WHERE length(seller_city) > 150
UNION ALL SELECT 'dim_seller.seller_state longer than 10', count(*) FROM dim_seller WHERE length(seller_state) > 10
UNION ALL SELECT 'dim_geolocation.geolocation_zip_code_prefix NULL', count(*) FROM dim_geolocation WHERE geolocation_zip_code_prefix IS NULL
UNION ALL SELECT 'dim_geolocation.geolocation_city longer than 150', count(*) FROM dim_geolocation WHERE length(geolocation_city) > 150
UNION ALL SELECT 'dim_geolocation.geolocation_state longer than 10', count(*) FROM dim_geolocation WHERE length(geolocation_state) > 10
UNION ALL SELECT 'dim_date.date_key NULL', count(*) FROM dim_date WHERE date_key IS NULL
UNION ALL SELECT 'dim_date.full_date NULL', count(*) FROM dim_date WHERE full_date IS NULL
UNION ALL SELECT 'dim_date.calendar_year NULL', count(*) FROM dim_date WHERE calendar_year IS NULL
UNION ALL SELECT 'dim_date.calendar_quarter NULL', count(*) FROM dim_date WHERE calendar_quarter IS NULL
UNION ALL SELECT 'dim_date.calendar_month NULL', count(*) FROM dim_date WHERE calendar_month IS NULL
UNION ALL SELECT 'dim_date.month_name longer than 20', count(*) FROM dim_date WHERE length(month_name) > 20
UNION ALL SELECT 'dim_date.month_name NULL', count(*) FROM dim_date WHERE month_name IS NULL
UNION ALL SELECT 'dim_date.week_of_year NULL', count(*) FROM dim_date WHERE week_of_year IS NULL
UNION ALL SELECT 'dim_date.day_of_month NULL', count(*) FROM dim_date WHERE day_of_month IS NULL
UNION ALL SELECT 'dim_date.day_of_week_number NULL', count(*) FROM dim_date WHERE day_of_week_number IS NULL
UNION ALL SELECT 'dim_date.day_name longer than 20', count(*) FROM dim_date WHERE length(day_name) > 20
UNION ALL SELECT 'dim_date.day_name NULL', count(*) FROM dim_date WHERE day_name IS NULL
UNION ALL SELECT 'dim_date.is_weekend NULL', count(*) FROM dim_date WHERE is_weekend IS NULL
UNION ALL SELECT 'fact_order.order_id longer than 100', count(*) FROM fact_order WHERE length(order_id) > 100
UNION ALL SELECT 'fact_order.order_id NULL', count(*) FROM fact_order WHERE order_id IS NULL
UNION ALL SELECT 'fact_order.order_status longer than 50', count(*) FROM fact_order WHERE length(order_status) > 50
UNION ALL SELECT 'fact_order_item.order_id longer than 100', count(*) FROM fact_order_item WHERE length(order_id) > 100
UNION ALL SELECT 'fact_order_item.order_id NULL', count(*) FROM fact_order_item WHERE order_id IS NULL
UNION ALL SELECT 'fact_order_item.order_item_id NULL', count(*) FROM fact_order_item WHERE order_item_id IS NULL
UNION ALL SELECT 'fact_payment.order_id longer than 100', count(*) FROM fact_payment WHERE length(order_id) > 100
UNION ALL SELECT 'fact_payment.order_id NULL', count(*) FROM fact_payment WHERE order_id IS NULL
UNION ALL SELECT 'fact_payment.payment_sequential NULL', count(*) FROM fact_payment WHERE payment_sequential IS NULL
UNION ALL SELECT 'fact_payment.payment_type longer than 50', count(*) FROM fact_payment WHERE length(payment_type) > 50
UNION ALL SELECT 'fact_review.review_id longer than 100', count(*) FROM fact_review WHERE length(review_id) > 100
UNION ALL SELECT 'fact_review.review_id NULL', count(*) FROM fact_review WHERE review_id IS NULL
UNION ALL SELECT 'fact_review.order_id longer than 100', count(*) FROM fact_review WHERE length(order_id) > 100
UNION ALL SELECT 'fact_review.order_id NULL', count(*) FROM fact_review WHERE order_id IS NULL
UNION ALL SELECT 'fact_review.review_comment_title longer than 1000', count(*) FROM fact_review WHERE length(review_comment_title) > 1000
UNION ALL SELECT 'fact_review.review_comment_message longer than 4000', count(*) FROM fact_review WHERE length(review_comment_message) > 4000
