SELECT * FROM cond_seller
