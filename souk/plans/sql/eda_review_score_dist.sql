SELECT review_score, count(*) AS review_count,
       CAST(round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS DECIMAL(9,2)) AS pct_reviews
FROM order_reviews GROUP BY review_score
