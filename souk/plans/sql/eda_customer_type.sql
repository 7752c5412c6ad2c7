WITH p AS (SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n FROM shop_orders o JOIN shoppers c ON o.customer_id = c.customer_id
           WHERE o.order_id IS NOT NULL GROUP BY c.customer_unique_id)
SELECT CASE WHEN n = 1 THEN 'One-time' ELSE 'Repeat' END AS customer_type, count(*) AS customers FROM p GROUP BY 1
