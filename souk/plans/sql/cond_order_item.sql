SELECT * FROM cond_order_item
