WITH d AS (SELECT DISTINCT review_id, order_id, review_score, CAST(review_creation_date AS DATE) AS review_date FROM stg_order_reviews
           WHERE review_creation_date IS NOT NULL)
SELECT review_date, count(*) AS review_count, count(*) FILTER (WHERE review_score BETWEEN 1 AND 5) AS scored_count,
       CAST(round(avg(CASE WHEN review_score BETWEEN 1 AND 5 THEN review_score END), 2) AS DECIMAL(18,2)) AS average_score
FROM d GROUP BY review_date
