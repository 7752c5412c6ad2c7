SELECT * FROM vw_category_performance
