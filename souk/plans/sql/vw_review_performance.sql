SELECT * FROM vw_review_performance
