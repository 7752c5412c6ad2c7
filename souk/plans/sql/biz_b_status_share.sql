SELECT order_status, count(*) AS order_count,
       CAST(round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS DECIMAL(10,2)) AS order_percentage
FROM order_rows GROUP BY order_status
