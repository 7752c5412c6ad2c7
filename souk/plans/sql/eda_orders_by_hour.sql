SELECT hour(order_purchase_timestamp) AS purchase_hour, count(*) AS orders FROM shop_orders GROUP BY 1
