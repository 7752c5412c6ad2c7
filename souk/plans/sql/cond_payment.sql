SELECT * FROM cond_payment
