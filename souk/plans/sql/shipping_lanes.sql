WITH shipped AS (
    SELECT s.seller_state, o.customer_state, i.order_id, i.freight_value, c.is_delivered, c.delivery_days,
           radians(CAST(a.avg_latitude AS DOUBLE)) AS lat_a, radians(CAST(a.avg_longitude AS DOUBLE)) AS lng_a,
           radians(CAST(b.avg_latitude AS DOUBLE)) AS lat_b, radians(CAST(b.avg_longitude AS DOUBLE)) AS lng_b
    FROM item_rows i JOIN orders_with_customer o ON i.order_id = o.order_id JOIN seller_rows s ON i.seller_id = s.seller_id
    JOIN cond_order c ON c.order_id = i.order_id
    LEFT JOIN dim_geolocation a ON a.geolocation_zip_code_prefix = s.seller_zip_code_prefix
    LEFT JOIN dim_geolocation b ON b.geolocation_zip_code_prefix = o.customer_zip_code_prefix
    WHERE s.seller_state IS NOT NULL AND o.customer_state IS NOT NULL
),
measured AS (
    SELECT *, 2 * 6371 * asin(sqrt(pow(sin((lat_b - lat_a) / 2), 2) + cos(lat_a) * cos(lat_b) * pow(sin((lng_b - lng_a) / 2), 2))) AS km FROM shipped
),
delivered AS (
    SELECT seller_state, customer_state, CAST(round(avg(delivery_days), 2) AS DECIMAL(18,2)) AS average_delivery_days
    FROM (SELECT DISTINCT seller_state, customer_state, order_id, delivery_days FROM shipped WHERE is_delivered = 1) GROUP BY ALL
)
SELECT seller_state, customer_state, count(*) AS item_count, count(DISTINCT order_id) AS order_count, 
       CAST(CAST((CAST(200 * sum(freight_value) AS HUGEINT) + count(freight_value)) // (2 * count(freight_value)) AS DECIMAL(18,0)) / 100 AS DECIMAL(18,2)) AS average_freight,
       avg(km) AS average_distance_km, any_value(average_delivery_days) AS average_delivery_days
FROM measured LEFT JOIN delivered USING (seller_state, customer_state) GROUP BY seller_state, customer_state
