WITH o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders WHERE order_id IS NOT NULL),
     s AS (SELECT o.order_id, c.customer_state FROM o JOIN shoppers c ON c.customer_id = o.customer_id)
SELECT s.customer_state, count(DISTINCT s.order_id) AS orders, CAST(sum(CAST(oi.price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS merchandise_sales,
       CAST(round(avg(CAST(oi.price AS DECIMAL(18,2))), 6) AS DECIMAL(18,6)) AS avg_item_price
FROM s JOIN order_items oi ON oi.order_id = s.order_id GROUP BY s.customer_state
