SELECT count(*) FILTER (WHERE review_score NOT BETWEEN 1 AND 5) AS invalid_review_score_rows FROM order_reviews
