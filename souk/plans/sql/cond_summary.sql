SELECT count(*) AS total_orders, count(*) FILTER (WHERE is_delivered = 1) AS delivered_orders,
       count(*) FILTER (WHERE is_cancelled = 1) AS cancelled_orders, count(*) FILTER (WHERE is_unavailable = 1) AS unavailable_orders,
       count(*) FILTER (WHERE is_delivery_late = 1) AS late_deliveries,
       CAST(CAST(round(avg(delivery_days), 6) AS DECIMAL(18,6)) AS DECIMAL(18,2)) AS avg_delivery_days,
       CAST(CAST(round(avg(delivery_delay_days), 6) AS DECIMAL(18,6)) AS DECIMAL(18,2)) AS avg_delivery_delay_days
FROM order_cond
