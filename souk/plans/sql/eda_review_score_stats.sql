SELECT review_score, count(*) AS reviews, CAST(round(avg(review_score), 6) AS DECIMAL(18,6)) AS score FROM order_reviews GROUP BY review_score
