SELECT order_status, is_delivered, is_cancelled, is_delivery_late, count(*) AS order_count
FROM cond_order GROUP BY order_status, is_delivered, is_cancelled, is_delivery_late
