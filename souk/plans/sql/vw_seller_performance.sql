SELECT * FROM vw_seller_performance
