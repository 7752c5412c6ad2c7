SELECT CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_payment_value,
       CAST(round(avg(CAST(payment_value AS DECIMAL(18,2))), 6) AS DECIMAL(18,6)) AS avg_payment_row_value,
       min(CAST(payment_value AS DECIMAL(18,2))) AS min_payment_row_value, max(CAST(payment_value AS DECIMAL(18,2))) AS max_payment_row_value
FROM order_payments
