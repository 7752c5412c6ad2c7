SELECT order_id, count(*) AS payment_count, CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_payment
FROM order_payments GROUP BY order_id HAVING count(*) > 1
