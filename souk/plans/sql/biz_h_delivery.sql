SELECT calendar_year, calendar_month, delivered_order_count, late_delivery_count, on_time_delivery_count,
       average_delivery_days, average_delivery_delay_days,
       CAST(round(100.0 * CAST(late_delivery_count AS DOUBLE) / NULLIF(CAST(delivered_order_count AS DOUBLE), 0), 2) AS DECIMAL(10,2)) AS late_delivery_rate_pct
FROM vw_delivery_performance
