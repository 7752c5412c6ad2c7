SELECT * FROM cond_order
