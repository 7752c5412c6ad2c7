SELECT *, CAST(round(100.0 * delivered_order_count / NULLIF(order_count, 0), 2) AS DECIMAL(10,2)) AS delivery_rate_pct,
       CAST(round(100.0 * cancelled_order_count / NULLIF(order_count, 0), 2) AS DECIMAL(10,2)) AS cancellation_rate_pct
FROM vw_state_performance
