SELECT *, CAST(round(100.0 * CAST(payment_value AS DOUBLE) / NULLIF(CAST(sum(payment_value) OVER () AS DOUBLE), 0), 2) AS DECIMAL(10,2)) AS payment_value_share_pct
FROM vw_payment_performance
