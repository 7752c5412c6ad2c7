WITH s AS (
  SELECT c.customer_state, count(*) AS delivered_orders, count(CASE WHEN o.is_delivery_late = 1 THEN 1 END) AS late_orders
  FROM order_cond o JOIN customer_rows c ON o.customer_id = c.customer_id
  WHERE o.is_delivered = 1 AND c.customer_state IS NOT NULL GROUP BY c.customer_state)
SELECT customer_state, delivered_orders, late_orders, CAST(round(100.0 * CAST(late_orders AS DOUBLE) / NULLIF(CAST(delivered_orders AS DOUBLE), 0), 2) AS DECIMAL(10,2)) AS late_delivery_rate_pct FROM s
