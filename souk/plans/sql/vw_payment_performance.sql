SELECT * FROM vw_payment_performance
