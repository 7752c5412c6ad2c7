SELECT * FROM cond_customer
