SELECT year(order_purchase_timestamp) AS purchase_year, month(order_purchase_timestamp) AS purchase_month, count(*) AS orders
FROM shop_orders GROUP BY 1, 2
