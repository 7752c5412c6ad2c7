WITH o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders WHERE order_id IS NOT NULL)
SELECT c.customer_unique_id, count(*) AS order_count FROM o JOIN shoppers c ON c.customer_id = o.customer_id GROUP BY c.customer_unique_id
