SELECT * FROM vw_delivery_performance
