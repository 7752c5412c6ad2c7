SELECT customer_activity_band, count(*) AS customer_count, CAST(sum(order_count) AS BIGINT) AS total_orders,
       CAST(sum(delivered_order_count) AS BIGINT) AS delivered_orders, CAST(sum(cancelled_order_count) AS BIGINT) AS cancelled_orders,
       CAST(sum(total_item_value) AS DECIMAL(18,2)) AS total_item_value, CAST(sum(total_freight_value) AS DECIMAL(18,2)) AS total_freight_value
FROM vw_customer_performance GROUP BY customer_activity_band
