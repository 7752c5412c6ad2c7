SELECT count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS delivered_late_rows FROM shop_orders
