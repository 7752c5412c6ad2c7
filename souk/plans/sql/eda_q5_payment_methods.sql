SELECT payment_type, count(*) AS payment_transactions, count(DISTINCT order_id) AS orders,
       CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS payment_value, CAST(round(avg(CAST(payment_value AS DECIMAL(18,2))), 6) AS DECIMAL(18,6)) AS avg_payment
FROM order_payments GROUP BY payment_type
