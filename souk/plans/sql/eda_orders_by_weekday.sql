SELECT dayname(order_purchase_timestamp) AS weekday_name, dayofweek(order_purchase_timestamp) + 1 AS weekday_number, count(*) AS orders
FROM shop_orders GROUP BY 1, 2
