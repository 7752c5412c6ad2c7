-- Reference formulation of the warehouse layers in plain SQL over the nine raw tables,
-- used to test the DataFrame plans. Surrogate keys number rows by MD5 bucket of the business key, then the key.
WITH
stg_orders AS (
    SELECT NULLIF(trim(order_id), '') AS order_id, NULLIF(trim(customer_id), '') AS customer_id,
           NULLIF(trim(order_status), '') AS order_status, order_purchase_timestamp, order_approved_at,
           order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
    FROM shop_orders
),
stg_order_items AS (
    SELECT NULLIF(trim(order_id), '') AS order_id, order_item_id, NULLIF(trim(product_id), '') AS product_id,
           NULLIF(trim(seller_id), '') AS seller_id, shipping_limit_date,
           CAST(price AS DECIMAL(18,2)) AS price, CAST(freight_value AS DECIMAL(18,2)) AS freight_value
    FROM order_items
),
stg_order_payments AS (
    SELECT NULLIF(trim(order_id), '') AS order_id, payment_sequential, NULLIF(trim(payment_type), '') AS payment_type,
           payment_installments, CAST(payment_value AS DECIMAL(18,2)) AS payment_value
    FROM order_payments
),
stg_order_reviews AS (
    SELECT NULLIF(trim(review_id), '') AS review_id, NULLIF(trim(order_id), '') AS order_id, review_score,
           NULLIF(trim(review_comment_title), '') AS review_comment_title,
           NULLIF(trim(review_comment_message), '') AS review_comment_message,
           CASE WHEN regexp_full_match(trim(review_creation_date), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(trim(review_creation_date), '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(trim(review_creation_date), '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(trim(review_creation_date), '%Y-%m-%d') END AS review_creation_date,
           CASE WHEN regexp_full_match(trim(review_answer_timestamp), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(trim(review_answer_timestamp), '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(trim(review_answer_timestamp), '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(trim(review_answer_timestamp), '%Y-%m-%d') END AS review_answer_timestamp
    FROM order_reviews
),
stg_customers AS (
    SELECT NULLIF(trim(customer_id), '') AS customer_id, NULLIF(trim(customer_unique_id), '') AS customer_unique_id,
           CASE WHEN regexp_full_match(trim(customer_zip_code_prefix), '[0-9]+')
                THEN TRY_CAST(trim(customer_zip_code_prefix) AS INTEGER) END AS customer_zip_code_prefix,
           NULLIF(trim(customer_city), '') AS customer_city, NULLIF(trim(customer_state), '') AS customer_state
    FROM shoppers
),
stg_products AS (
    SELECT NULLIF(trim(product_id), '') AS product_id, NULLIF(trim(product_category_name), '') AS product_category_name,
           TRY_CAST(product_name_lenght AS INTEGER) AS product_name_lenght,
           TRY_CAST(product_description_lenght AS INTEGER) AS product_description_lenght,
           TRY_CAST(product_photos_qty AS INTEGER) AS product_photos_qty,
           CAST(product_weight_g AS DECIMAL(18,2)) AS product_weight_g,
           CAST(product_length_cm AS DECIMAL(18,2)) AS product_length_cm,
           CAST(product_height_cm AS DECIMAL(18,2)) AS product_height_cm,
           CAST(product_width_cm AS DECIMAL(18,2)) AS product_width_cm
    FROM products
),
stg_sellers AS (
    SELECT NULLIF(trim(seller_id), '') AS seller_id,
           CASE WHEN regexp_full_match(trim(seller_zip_code_prefix), '[0-9]+')
                THEN TRY_CAST(trim(seller_zip_code_prefix) AS INTEGER) END AS seller_zip_code_prefix,
           NULLIF(trim(seller_city), '') AS seller_city, NULLIF(trim(seller_state), '') AS seller_state
    FROM sellers
),
stg_geolocation AS (
    SELECT CASE WHEN regexp_full_match(trim(geolocation_zip_code_prefix), '[0-9]+')
                THEN TRY_CAST(trim(geolocation_zip_code_prefix) AS INTEGER) END AS geolocation_zip_code_prefix,
           CAST(geolocation_lat AS DECIMAL(12,8)) AS geolocation_lat, CAST(geolocation_lng AS DECIMAL(12,8)) AS geolocation_lng,
           NULLIF(trim(geolocation_city), '') AS geolocation_city, NULLIF(trim(geolocation_state), '') AS geolocation_state
    FROM geolocation
),
stg_category_translation AS (
    SELECT NULLIF(trim(column1), '') AS product_category_name, NULLIF(trim(column2), '') AS product_category_name_english
    FROM category_translation
),
customer_rows AS (
    SELECT customer_id, max(customer_unique_id) AS customer_unique_id, max(customer_zip_code_prefix) AS customer_zip_code_prefix,
           max(customer_city) AS customer_city, max(customer_state) AS customer_state
    FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id
),
dim_customer AS (
    SELECT row_number() OVER (ORDER BY CAST(('0x' || substr(md5(concat_ws(chr(1), CAST(customer_id AS VARCHAR))), 1, 8)) AS BIGINT) % 65536, customer_id) AS customer_key, customer_id, customer_unique_id,
           customer_zip_code_prefix, customer_city, customer_state
    FROM customer_rows
),
seller_rows AS (
    SELECT seller_id, max(seller_zip_code_prefix) AS seller_zip_code_prefix, max(seller_city) AS seller_city,
           max(seller_state) AS seller_state
    FROM stg_sellers WHERE seller_id IS NOT NULL GROUP BY seller_id
),
dim_seller AS (
    SELECT row_number() OVER (ORDER BY CAST(('0x' || substr(md5(concat_ws(chr(1), CAST(seller_id AS VARCHAR))), 1, 8)) AS BIGINT) % 65536, seller_id) AS seller_key, * FROM seller_rows
),
translated AS (
    SELECT product_category_name, max(product_category_name_english) AS product_category_name_english
    FROM stg_category_translation WHERE product_category_name IS NOT NULL GROUP BY product_category_name
),
category_rows AS (
    SELECT product_category_name, product_category_name_english, 0 AS untranslated FROM translated
    UNION ALL
    SELECT DISTINCT p.product_category_name, CAST(NULL AS VARCHAR), 1
    FROM stg_products p
    WHERE p.product_category_name IS NOT NULL
      AND p.product_category_name NOT IN (SELECT product_category_name FROM translated)
),
dim_category AS (
    SELECT row_number() OVER (ORDER BY untranslated, CAST(('0x' || substr(md5(concat_ws(chr(1), CAST(product_category_name AS VARCHAR))), 1, 8)) AS BIGINT) % 65536, product_category_name) AS category_key,
           product_category_name, product_category_name_english
    FROM category_rows
),
product_rows AS (
    SELECT p.product_id, c.category_key, p.product_category_name, c.product_category_name_english,
           p.product_name_lenght, p.product_description_lenght, p.product_photos_qty, p.product_weight_g,
           p.product_length_cm, p.product_height_cm, p.product_width_cm
    FROM stg_products p LEFT JOIN dim_category c ON p.product_category_name = c.product_category_name
    WHERE p.product_id IS NOT NULL
),
dim_product AS (
    SELECT row_number() OVER (ORDER BY CAST(('0x' || substr(md5(concat_ws(chr(1), CAST(product_id AS VARCHAR))), 1, 8)) AS BIGINT) % 65536, product_id, product_category_name NULLS FIRST) AS product_key, * FROM product_rows
),
dim_geolocation AS (
    SELECT row_number() OVER (ORDER BY CAST(('0x' || substr(md5(concat_ws(chr(1), CAST(geolocation_zip_code_prefix AS VARCHAR))), 1, 8)) AS BIGINT) % 65536, geolocation_zip_code_prefix) AS geolocation_key, *
    FROM (
        SELECT geolocation_zip_code_prefix, max(geolocation_city) AS geolocation_city,
               max(geolocation_state) AS geolocation_state,
               CAST(round(avg(geolocation_lat), 8) AS DECIMAL(12,8)) AS avg_latitude,
               CAST(round(avg(geolocation_lng), 8) AS DECIMAL(12,8)) AS avg_longitude
        FROM stg_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY geolocation_zip_code_prefix
    )
),
dim_date AS (
    SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
           CAST(year(d) AS INTEGER) AS calendar_year, CAST(quarter(d) AS INTEGER) AS calendar_quarter,
           CAST(month(d) AS INTEGER) AS calendar_month, monthname(d) AS month_name,
           CAST(week(d) AS INTEGER) AS week_of_year, CAST(day(d) AS INTEGER) AS day_of_month,
           CAST(isodow(d) AS INTEGER) AS day_of_week_number, dayname(d) AS day_name,
           CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS is_weekend
    FROM (
        SELECT CAST(gs AS DATE) AS d
        FROM (SELECT min(CAST(order_purchase_timestamp AS DATE)) AS lo, max(CAST(order_purchase_timestamp AS DATE)) AS hi
              FROM stg_orders) b,
             generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) t(gs)
        WHERE b.lo IS NOT NULL
    )
),
order_rows AS (
    SELECT DISTINCT order_id, customer_id,
           CAST(year(order_purchase_timestamp) * 10000 + month(order_purchase_timestamp) * 100
                + day(order_purchase_timestamp) AS INTEGER) AS purchase_date_key,
           order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
           order_delivered_customer_date, order_estimated_delivery_date
    FROM stg_orders WHERE order_id IS NOT NULL
),
fact_order AS (
    SELECT row_number() OVER (ORDER BY CAST(('0x' || substr(md5(concat_ws(chr(1), CAST(o.order_id AS VARCHAR))), 1, 8)) AS BIGINT) % 65536, o.order_id, o.customer_id NULLS FIRST, o.order_status NULLS FIRST) AS order_key,
           o.order_id, c.customer_key, o.purchase_date_key, o.order_status, o.order_purchase_timestamp,
           o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date,
           o.order_estimated_delivery_date
    FROM order_rows o LEFT JOIN dim_customer c ON o.customer_id = c.customer_id
),
orders_with_customer AS (
    SELECT o.*, CASE WHEN c.customer_id IS NOT NULL THEN 1 END AS customer_known, c.customer_unique_id,
           c.customer_state, c.customer_city, c.customer_zip_code_prefix
    FROM order_rows o LEFT JOIN customer_rows c ON o.customer_id = c.customer_id
),
item_rows AS (
    SELECT *, CAST(coalesce(price, 0) + coalesce(freight_value, 0) AS DECIMAL(18,2)) AS item_gross_value
    FROM stg_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
),
fact_order_item AS (
    SELECT row_number() OVER (ORDER BY CAST(('0x' || substr(md5(concat_ws(chr(1), CAST(i.order_id AS VARCHAR), CAST(i.order_item_id AS VARCHAR))), 1, 8)) AS BIGINT) % 65536, i.order_id, i.order_item_id, i.product_id NULLS FIRST, i.seller_id NULLS FIRST) AS order_item_key,
           i.order_id, i.order_item_id, p.product_key, s.seller_key, i.shipping_limit_date, i.price, i.freight_value,
           i.item_gross_value
    FROM item_rows i LEFT JOIN dim_product p ON i.product_id = p.product_id
                     LEFT JOIN dim_seller s ON i.seller_id = s.seller_id
),
payment_rows AS (
    SELECT * FROM stg_order_payments WHERE order_id IS NOT NULL
),
fact_payment AS (
    SELECT row_number() OVER (ORDER BY CAST(('0x' || substr(md5(concat_ws(chr(1), CAST(order_id AS VARCHAR), CAST(payment_sequential AS VARCHAR))), 1, 8)) AS BIGINT) % 65536, order_id, payment_sequential NULLS FIRST, payment_type NULLS FIRST) AS payment_key, *
    FROM payment_rows
),
review_rows AS (
    SELECT DISTINCT * FROM stg_order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL
),
fact_review AS (
    SELECT row_number() OVER (ORDER BY CAST(('0x' || substr(md5(concat_ws(chr(1), CAST(review_id AS VARCHAR), CAST(order_id AS VARCHAR))), 1, 8)) AS BIGINT) % 65536, review_id, order_id, review_score NULLS FIRST) AS review_key, * FROM review_rows
),
order_cond AS (
    SELECT o.*,
           CASE WHEN order_status = 'delivered' THEN 1 ELSE 0 END AS is_delivered,
           CASE WHEN order_status = 'canceled' THEN 1 ELSE 0 END AS is_cancelled,
           CASE WHEN order_status = 'unavailable' THEN 1 ELSE 0 END AS is_unavailable,
           CASE WHEN order_status = 'delivered' THEN 1 ELSE 0 END AS is_completed,
           CAST(datediff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_days,
           CAST(datediff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_approved_at AS DATE)) AS INTEGER) AS approval_days,
           CAST(datediff('day', CAST(order_delivered_carrier_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS carrier_days,
           CAST(datediff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_estimated_delivery_date AS DATE)) AS INTEGER) AS estimated_delivery_days,
           CAST(datediff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_delay_days,
           CASE WHEN order_delivered_customer_date IS NULL OR order_estimated_delivery_date IS NULL THEN NULL
                WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END AS is_delivery_late,
           CASE WHEN order_delivered_customer_date IS NULL OR order_estimated_delivery_date IS NULL THEN NULL
                WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN 1 ELSE 0 END AS is_delivery_on_time,
           CASE WHEN order_purchase_timestamp IS NULL THEN 0 ELSE 1 END AS has_purchase_timestamp,
           CASE WHEN order_approved_at IS NULL THEN 0 ELSE 1 END AS has_approval_timestamp,
           CASE WHEN order_delivered_carrier_date IS NULL THEN 0 ELSE 1 END AS has_carrier_timestamp,
           CASE WHEN order_delivered_customer_date IS NULL THEN 0 ELSE 1 END AS has_customer_delivery_timestamp,
           CASE WHEN order_estimated_delivery_date IS NULL THEN 0 ELSE 1 END AS has_estimated_delivery_timestamp
    FROM orders_with_customer o
),
cond_order AS (
    SELECT f.order_key, c.order_id, c.order_status, c.is_delivered, c.is_cancelled, c.is_unavailable, c.is_completed,
           c.delivery_days, c.approval_days, c.carrier_days, c.estimated_delivery_days, c.delivery_delay_days,
           c.is_delivery_late, c.is_delivery_on_time, c.has_purchase_timestamp, c.has_approval_timestamp,
           c.has_carrier_timestamp, c.has_customer_delivery_timestamp, c.has_estimated_delivery_timestamp
    FROM fact_order f JOIN order_cond c ON f.order_id = c.order_id
),
item_cond AS (
    SELECT i.*,
           CASE WHEN price IS NULL THEN 'Unknown' WHEN price < 50 THEN 'Under 50' WHEN price < 100 THEN '50-99'
                WHEN price < 250 THEN '100-249' WHEN price < 500 THEN '250-499' ELSE '500+' END AS item_value_band,
           CASE WHEN freight_value IS NULL THEN 'Unknown' WHEN freight_value < 10 THEN 'Under 10'
                WHEN freight_value < 25 THEN '10-24' WHEN freight_value < 50 THEN '25-49' ELSE '50+' END AS freight_band,
           CASE WHEN price > 0 AND freight_value IS NOT NULL
                THEN CAST(round(CAST(freight_value AS DOUBLE) / CAST(price AS DOUBLE), 6) AS DECIMAL(18,6)) END AS freight_ratio,
           CASE WHEN price IS NULL THEN 0 ELSE 1 END AS has_price,
           CASE WHEN freight_value IS NULL THEN 0 ELSE 1 END AS has_freight
    FROM fact_order_item i
),
cond_order_item AS (
    SELECT order_item_key, order_id, order_item_id, item_value_band, freight_band, freight_ratio, has_price, has_freight
    FROM item_cond
),
items_per_order AS (
    SELECT order_id, count(*) AS item_count, CAST(sum(coalesce(price, 0)) AS DECIMAL(18,2)) AS item_value,
           CAST(sum(coalesce(freight_value, 0)) AS DECIMAL(18,2)) AS freight_value
    FROM item_rows GROUP BY order_id
),
customer_activity AS (
    SELECT o.customer_id, CAST(count(*) AS INTEGER) AS order_count,
           CAST(sum(o.is_delivered) AS INTEGER) AS delivered_order_count,
           CAST(sum(o.is_cancelled) AS INTEGER) AS cancelled_order_count,
           CAST(sum(coalesce(i.item_value, 0)) AS DECIMAL(18,2)) AS total_item_value,
           CAST(sum(coalesce(i.freight_value, 0)) AS DECIMAL(18,2)) AS total_freight_value
    FROM order_cond o LEFT JOIN items_per_order i ON o.order_id = i.order_id
    WHERE o.customer_id IS NOT NULL
    GROUP BY o.customer_id
),
cond_customer AS (
    SELECT d.customer_key, d.customer_id, coalesce(a.order_count, 0) AS order_count,
           coalesce(a.delivered_order_count, 0) AS delivered_order_count,
           coalesce(a.cancelled_order_count, 0) AS cancelled_order_count,
           coalesce(a.total_item_value, 0)::DECIMAL(18,2) AS total_item_value,
           coalesce(a.total_freight_value, 0)::DECIMAL(18,2) AS total_freight_value,
           CASE WHEN coalesce(a.order_count, 0) = 0 THEN 'No Orders' WHEN a.order_count = 1 THEN 'One Order'
                WHEN a.order_count <= 3 THEN '2-3 Orders' ELSE '4+ Orders' END AS customer_activity_band
    FROM dim_customer d LEFT JOIN customer_activity a ON d.customer_id = a.customer_id
),
seller_activity AS (
    SELECT seller_id, CAST(count(*) AS INTEGER) AS item_count, CAST(count(DISTINCT order_id) AS INTEGER) AS order_count,
           CAST(sum(coalesce(price, 0)) AS DECIMAL(18,2)) AS total_item_value,
           CAST(sum(coalesce(freight_value, 0)) AS DECIMAL(18,2)) AS total_freight_value,
           CAST(CAST(round(avg(price), 6) AS DECIMAL(18,6)) AS DECIMAL(18,2)) AS average_item_price
    FROM item_rows WHERE seller_id IS NOT NULL GROUP BY seller_id
),
cond_seller AS (
    SELECT d.seller_key, d.seller_id, coalesce(a.item_count, 0) AS item_count, coalesce(a.order_count, 0) AS order_count,
           coalesce(a.total_item_value, 0)::DECIMAL(18,2) AS total_item_value,
           coalesce(a.total_freight_value, 0)::DECIMAL(18,2) AS total_freight_value,
           a.average_item_price,
           CASE WHEN coalesce(a.item_count, 0) = 0 THEN 'No Items' WHEN a.item_count <= 10 THEN 'Low Volume'
                WHEN a.item_count <= 100 THEN 'Medium Volume' ELSE 'High Volume' END AS seller_activity_band
    FROM dim_seller d LEFT JOIN seller_activity a ON d.seller_id = a.seller_id
),
product_cond AS (
    SELECT p.*,
           CASE WHEN product_length_cm IS NULL OR product_height_cm IS NULL OR product_width_cm IS NULL THEN 'Unknown'
                WHEN product_length_cm * product_height_cm * product_width_cm < 1000 THEN 'Small'
                WHEN product_length_cm * product_height_cm * product_width_cm < 10000 THEN 'Medium' ELSE 'Large' END AS product_size_band,
           CASE WHEN product_weight_g IS NULL THEN 'Unknown' WHEN product_weight_g < 1000 THEN 'Under 1kg'
                WHEN product_weight_g < 5000 THEN '1-5kg' WHEN product_weight_g < 10000 THEN '5-10kg' ELSE '10kg+' END AS product_weight_band,
           CASE WHEN product_photos_qty IS NULL THEN 'Unknown' WHEN product_photos_qty = 0 THEN 'No Photos'
                WHEN product_photos_qty <= 3 THEN '1-3 Photos' WHEN product_photos_qty <= 6 THEN '4-6 Photos' ELSE '7+ Photos' END AS photo_band,
           CASE WHEN product_description_lenght IS NULL THEN 'Unknown' WHEN product_description_lenght < 100 THEN 'Short'
                WHEN product_description_lenght < 500 THEN 'Medium' ELSE 'Long' END AS description_length_band
    FROM dim_product p
),
cond_product AS (
    SELECT product_key, product_id, product_size_band, product_weight_band, photo_band, description_length_band FROM product_cond
),
payment_cond AS (
    SELECT p.*,
           CASE WHEN payment_value IS NULL THEN 'Unknown' WHEN payment_value < 50 THEN 'Under 50' WHEN payment_value < 100 THEN '50-99'
                WHEN payment_value < 250 THEN '100-249' WHEN payment_value < 500 THEN '250-499' ELSE '500+' END AS payment_value_band,
           CASE WHEN payment_installments IS NULL THEN 'Unknown' WHEN payment_installments = 1 THEN '1'
                WHEN payment_installments <= 3 THEN '2-3' WHEN payment_installments <= 6 THEN '4-6'
                WHEN payment_installments <= 12 THEN '7-12' ELSE '13+' END AS installment_band,
           CASE WHEN payment_installments > 6 THEN 1 ELSE 0 END AS is_high_installment
    FROM fact_payment p
),
cond_payment AS (
    SELECT payment_key, order_id, payment_type, payment_installments, payment_value, payment_value_band,
           installment_band, is_high_installment
    FROM payment_cond
),
review_cond AS (
    SELECT r.*,
           CASE WHEN review_score IS NULL THEN 'Unknown' WHEN review_score IN (1, 2) THEN 'Negative'
                WHEN review_score = 3 THEN 'Neutral' WHEN review_score IN (4, 5) THEN 'Positive' ELSE 'Invalid' END AS review_band,
           CASE WHEN review_score IS NULL THEN NULL WHEN review_score IN (4, 5) THEN 1 ELSE 0 END AS is_positive_review,
           CASE WHEN review_score IS NULL THEN NULL WHEN review_score = 3 THEN 1 ELSE 0 END AS is_neutral_review,
           CASE WHEN review_score IS NULL THEN NULL WHEN review_score IN (1, 2) THEN 1 ELSE 0 END AS is_negative_review,
           CASE WHEN review_comment_title IS NULL THEN 0 ELSE 1 END AS has_comment_title,
           CASE WHEN review_comment_message IS NULL THEN 0 ELSE 1 END AS has_comment_message,
           CASE WHEN review_answer_timestamp IS NULL THEN 0 ELSE 1 END AS has_answer_timestamp,
           CAST(datediff('day', CAST(review_creation_date AS DATE), CAST(review_answer_timestamp AS DATE)) AS INTEGER) AS answer_delay_days
    FROM fact_review r
),
cond_review AS (
    SELECT review_key, review_id, order_id, review_score, review_band, is_positive_review, is_neutral_review,
           is_negative_review, has_comment_title, has_comment_message, has_answer_timestamp, answer_delay_days
    FROM review_cond
),
vw_monthly_sales AS (
    SELECT CAST(year(o.order_purchase_timestamp) AS INTEGER) AS calendar_year,
           CAST(month(o.order_purchase_timestamp) AS INTEGER) AS calendar_month,
           make_date(CAST(year(o.order_purchase_timestamp) AS INTEGER), CAST(month(o.order_purchase_timestamp) AS INTEGER), 1) AS month_start,
           CAST(sum(i.item_count) AS BIGINT) AS item_count, count(*) AS order_count,
           count(DISTINCT CASE WHEN o.customer_known = 1 THEN o.customer_id END) AS customer_count,
           CAST(sum(i.item_value) AS DECIMAL(18,2)) AS item_value,
           CAST(sum(i.freight_value) AS DECIMAL(18,2)) AS freight_value,
           CAST(round(CAST(sum(i.item_value) AS DOUBLE) / count(*), 2) AS DECIMAL(18,2)) AS item_value_per_order
    FROM orders_with_customer o JOIN items_per_order i ON o.order_id = i.order_id
    WHERE o.order_purchase_timestamp IS NOT NULL
    GROUP BY 1, 2, 3
),
vw_state_performance AS (
    SELECT o.customer_state, count(*) AS order_count,
           count(CASE WHEN o.is_delivered = 1 THEN 1 END) AS delivered_order_count,
           count(CASE WHEN o.is_cancelled = 1 THEN 1 END) AS cancelled_order_count,
           CAST(sum(i.item_count) AS BIGINT) AS item_count,
           CAST(coalesce(sum(coalesce(i.item_value, 0)), 0) AS DECIMAL(18,2)) AS item_value,
           CAST(coalesce(sum(coalesce(i.freight_value, 0)), 0) AS DECIMAL(18,2)) AS freight_value,
           CAST(CAST(round(avg(o.delivery_days), 6) AS DECIMAL(18,6)) AS DECIMAL(18,2)) AS average_delivery_days,
           CAST(CAST(round(avg(o.delivery_delay_days), 6) AS DECIMAL(18,6)) AS DECIMAL(18,2)) AS average_delivery_delay_days
    FROM order_cond o LEFT JOIN items_per_order i ON o.order_id = i.order_id
    WHERE o.customer_known = 1 AND o.customer_state IS NOT NULL
    GROUP BY o.customer_state
),
category_sales AS (
    SELECT p.category_key, count(*) AS item_count, count(DISTINCT i.order_id) AS order_count,
           count(DISTINCT i.product_id) AS product_count,
           CAST(sum(coalesce(i.price, 0)) AS DECIMAL(18,2)) AS item_value,
           CAST(sum(coalesce(i.freight_value, 0)) AS DECIMAL(18,2)) AS freight_value,
           CAST(CAST(round(avg(i.price), 6) AS DECIMAL(18,6)) AS DECIMAL(18,2)) AS average_item_price
    FROM item_rows i JOIN product_rows p ON i.product_id = p.product_id
    WHERE p.category_key IS NOT NULL
    GROUP BY p.category_key
),
vw_category_performance AS (
    SELECT c.category_key, c.product_category_name, c.product_category_name_english,
           coalesce(s.item_count, 0) AS item_count, coalesce(s.order_count, 0) AS order_count,
           coalesce(s.product_count, 0) AS product_count,
           coalesce(s.item_value, 0)::DECIMAL(18,2) AS item_value, coalesce(s.freight_value, 0)::DECIMAL(18,2) AS freight_value,
           s.average_item_price
    FROM dim_category c LEFT JOIN category_sales s ON c.category_key = s.category_key
),
vw_executive_kpis AS (
    SELECT * FROM
    (SELECT count(*) AS total_orders,
            count(DISTINCT CASE WHEN customer_known = 1 THEN customer_id END) AS unique_customers,
            count(CASE WHEN is_delivered = 1 THEN 1 END) AS delivered_orders,
            count(CASE WHEN is_cancelled = 1 THEN 1 END) AS cancelled_orders,
            count(CASE WHEN is_delivery_late = 1 THEN 1 END) AS late_deliveries
     FROM order_cond) o,
    (SELECT count(*) AS total_order_items, CAST(coalesce(sum(coalesce(price, 0)), 0) AS DECIMAL(18,2)) AS total_item_value,
            CAST(coalesce(sum(coalesce(freight_value, 0)), 0) AS DECIMAL(18,2)) AS total_freight_value FROM item_rows) i,
    (SELECT CAST(coalesce(sum(coalesce(payment_value, 0)), 0) AS DECIMAL(18,2)) AS total_payment_value FROM payment_rows) p,
    (SELECT count(*) AS total_reviews, CAST(round(avg(review_score), 6) AS DECIMAL(18,6)) AS average_review_score FROM review_rows) r
),
vw_delivery_performance AS (
    SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS calendar_year,
           CAST(month(order_purchase_timestamp) AS INTEGER) AS calendar_month,
           count(*) AS delivered_order_count,
           count(CASE WHEN is_delivery_late = 1 THEN 1 END) AS late_delivery_count,
           count(CASE WHEN is_delivery_on_time = 1 THEN 1 END) AS on_time_delivery_count,
           CAST(CAST(round(avg(delivery_days), 6) AS DECIMAL(18,6)) AS DECIMAL(18,2)) AS average_delivery_days,
           CAST(CAST(round(avg(delivery_delay_days), 6) AS DECIMAL(18,6)) AS DECIMAL(18,2)) AS average_delivery_delay_days
    FROM order_cond WHERE is_delivered = 1 AND order_purchase_timestamp IS NOT NULL
    GROUP BY 1, 2
),
payment_rows_cond AS (
    SELECT *, CASE WHEN payment_value IS NULL THEN 'Unknown' WHEN payment_value < 50 THEN 'Under 50' WHEN payment_value < 100 THEN '50-99'
                   WHEN payment_value < 250 THEN '100-249' WHEN payment_value < 500 THEN '250-499' ELSE '500+' END AS payment_value_band,
              CASE WHEN payment_installments > 6 THEN 1 ELSE 0 END AS is_high_installment
    FROM payment_rows
),
vw_payment_performance AS (
    SELECT payment_type, count(*) AS payment_count, count(DISTINCT order_id) AS order_count,
           CAST(sum(coalesce(payment_value, 0)) AS DECIMAL(18,2)) AS payment_value,
           CAST(CAST(round(avg(payment_value), 6) AS DECIMAL(18,6)) AS DECIMAL(18,2)) AS average_payment_value,
           CAST(CAST(round(avg(payment_installments), 6) AS DECIMAL(18,6)) AS DECIMAL(18,2)) AS average_installments,
           count(CASE WHEN is_high_installment = 1 THEN 1 END) AS high_installment_payment_count
    FROM payment_rows_cond GROUP BY payment_type
),
vw_review_performance AS (
    SELECT review_score, review_band, count(*) AS review_count,
           count(CASE WHEN has_comment_message = 1 THEN 1 END) AS reviews_with_message,
           CAST(CAST(round(avg(answer_delay_days), 6) AS DECIMAL(18,6)) AS DECIMAL(18,2)) AS average_answer_delay_days
    FROM review_cond GROUP BY review_score, review_band
),
vw_seller_performance AS (
    SELECT d.seller_key, d.seller_id, d.seller_city, d.seller_state, d.seller_zip_code_prefix, c.item_count, c.order_count,
           c.total_item_value, c.total_freight_value, c.average_item_price, c.seller_activity_band
    FROM dim_seller d JOIN cond_seller c ON d.seller_key = c.seller_key
),
vw_customer_performance AS (
    SELECT d.customer_key, d.customer_id, d.customer_unique_id, d.customer_city, d.customer_state, d.customer_zip_code_prefix,
           c.order_count, c.delivered_order_count, c.cancelled_order_count, c.total_item_value, c.total_freight_value,
           c.customer_activity_band
    FROM dim_customer d JOIN cond_customer c ON d.customer_key = c.customer_key
)
