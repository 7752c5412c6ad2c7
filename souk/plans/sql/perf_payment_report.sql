SELECT payment_type, count(*) AS payment_count, count(DISTINCT order_id) AS order_count,
       CAST(sum(coalesce(payment_value, 0)) AS DECIMAL(18,2)) AS total_payment_value
FROM payment_rows GROUP BY payment_type
