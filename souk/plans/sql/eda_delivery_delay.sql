WITH d AS (SELECT date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS days
           FROM shop_orders WHERE order_delivered_customer_date IS NOT NULL)
SELECT CAST(round(avg(days), 6) AS DECIMAL(18,6)) AS avg_delivery_delay_days, max(days) AS max_delivery_delay_days FROM d
