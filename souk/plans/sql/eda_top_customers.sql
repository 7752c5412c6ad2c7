WITH po AS (SELECT DISTINCT o.order_id, c.customer_unique_id, c.customer_state FROM shop_orders o JOIN shoppers c ON o.customer_id = c.customer_id WHERE o.order_id IS NOT NULL),
     it AS (SELECT order_id, sum(coalesce(CAST(price AS DECIMAL(18,2)), 0)) AS m, sum(coalesce(CAST(freight_value AS DECIMAL(18,2)), 0)) AS f FROM order_items GROUP BY order_id),
     g AS (SELECT customer_unique_id, customer_state, count(DISTINCT po.order_id) AS orders, CAST(coalesce(sum(m), 0) AS DECIMAL(18,2)) AS merchandise_sales,
                  CAST(coalesce(sum(f), 0) AS DECIMAL(18,2)) AS freight_value FROM po JOIN it ON po.order_id = it.order_id GROUP BY 1, 2)
SELECT *, CAST(merchandise_sales + freight_value AS DECIMAL(18,2)) AS total_item_value FROM g
ORDER BY total_item_value DESC, customer_unique_id ASC NULLS FIRST, customer_state ASC NULLS FIRST LIMIT 100
