SELECT min(order_delivered_customer_date) AS first_customer_delivery, max(order_delivered_customer_date) AS last_customer_delivery FROM shop_orders
