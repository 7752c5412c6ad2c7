SELECT payment_type, count(*) AS payment_rows, CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_payment_value
FROM order_payments GROUP BY payment_type
