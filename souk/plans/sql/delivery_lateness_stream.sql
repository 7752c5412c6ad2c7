SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS calendar_year, CAST(month(order_purchase_timestamp) AS INTEGER) AS calendar_month,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT CASE WHEN order_status = 'delivered' THEN order_id END) AS delivered_order_count,
       count(DISTINCT CASE WHEN order_status = 'delivered' AND order_delivered_customer_date > order_estimated_delivery_date THEN order_id END) AS late_delivery_count
FROM stg_orders WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY 1, 2
