SELECT * FROM cond_product
