WITH a AS (
  SELECT s.seller_id, s.seller_city, s.seller_state, count(DISTINCT i.order_id) AS order_count,
         count(*) FILTER (WHERE o.is_delivered = 1) AS delivered_order_count,
         count(*) FILTER (WHERE o.is_delivery_late = 1) AS late_order_count,
         CAST(CAST(round(avg(CASE WHEN o.is_delivered = 1 THEN o.delivery_days END), 6) AS DECIMAL(18,6)) AS DECIMAL(18,2)) AS average_delivery_days
  FROM item_rows i JOIN seller_rows s ON i.seller_id = s.seller_id JOIN order_cond o ON i.order_id = o.order_id
  GROUP BY 1, 2, 3)
SELECT seller_id, seller_city, seller_state, order_count, delivered_order_count, late_order_count,
       CAST(round(100.0 * late_order_count / NULLIF(delivered_order_count, 0), 2) AS DECIMAL(10,2)) AS late_delivery_rate_pct,
       average_delivery_days
FROM a ORDER BY late_delivery_rate_pct DESC NULLS LAST, seller_id ASC, seller_city ASC NULLS FIRST, seller_state ASC NULLS FIRST LIMIT 50
