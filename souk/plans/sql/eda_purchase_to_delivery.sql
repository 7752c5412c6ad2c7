WITH d AS (SELECT date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS days
           FROM shop_orders WHERE order_delivered_customer_date IS NOT NULL)
SELECT CAST(round(avg(days), 6) AS DECIMAL(18,6)) AS avg_purchase_to_delivery_days, min(days) AS min_purchase_to_delivery_days,
       max(days) AS max_purchase_to_delivery_days FROM d
