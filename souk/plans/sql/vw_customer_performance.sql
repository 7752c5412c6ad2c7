SELECT * FROM vw_customer_performance
