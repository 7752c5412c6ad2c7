SELECT review_score, count(*) AS review_count, count(*) FILTER (WHERE is_positive_review = 1) AS positive_count,
       count(*) FILTER (WHERE is_neutral_review = 1) AS neutral_count, count(*) FILTER (WHERE is_negative_review = 1) AS negative_count
FROM review_cond GROUP BY review_score
