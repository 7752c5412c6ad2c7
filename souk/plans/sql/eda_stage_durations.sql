SELECT CAST(round(avg(date_diff('day', CAST(order_approved_at AS DATE), CAST(order_delivered_carrier_date AS DATE))), 6) AS DECIMAL(18,6)) AS avg_approval_to_carrier_days,
       CAST(round(avg(date_diff('day', CAST(order_delivered_carrier_date AS DATE), CAST(order_delivered_customer_date AS DATE))), 6) AS DECIMAL(18,6)) AS avg_carrier_to_customer_days
FROM shop_orders
WHERE order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL
