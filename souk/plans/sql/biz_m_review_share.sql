SELECT review_score, review_band, review_count, reviews_with_message, average_answer_delay_days,
       CAST(round(100.0 * CAST(review_count AS DOUBLE) / NULLIF(CAST(sum(review_count) OVER () AS DOUBLE), 0), 2) AS DECIMAL(10,2)) AS review_share_pct
FROM vw_review_performance
