SELECT * FROM fact_order
