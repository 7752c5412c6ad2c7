SELECT * FROM fact_order_item
