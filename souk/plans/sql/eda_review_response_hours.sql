SELECT CAST(round(avg(datediff('hour', review_creation_date, review_answer_timestamp)), 6) AS DECIMAL(18,6)) AS avg_response_hours
FROM stg_order_reviews WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL
