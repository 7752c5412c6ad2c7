SELECT CASE WHEN order_count = 1 THEN 'One-time customer' WHEN order_count BETWEEN 2 AND 3 THEN 'Repeat customer'
            WHEN order_count BETWEEN 4 AND 5 THEN 'High-repeat customer' ELSE 'Very-high-repeat customer' END AS customer_segment,
       count(*) AS customer_count, CAST(sum(order_count) AS BIGINT) AS total_orders,
       CAST(sum(total_item_value) AS DECIMAL(18,2)) AS total_item_value,
       CAST(CAST(round(avg(total_item_value), 6) AS DECIMAL(18,6)) AS DECIMAL(18,2)) AS average_customer_item_value
FROM cond_customer GROUP BY 1
