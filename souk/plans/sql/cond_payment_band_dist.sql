SELECT payment_type, payment_value_band, count(*) AS payment_count,
       CAST(sum(coalesce(payment_value, 0)) AS DECIMAL(18,2)) AS payment_value
FROM payment_rows_cond GROUP BY payment_type, payment_value_band
