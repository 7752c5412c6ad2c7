SELECT count(*) AS total_reviews,
       count(*) FILTER (WHERE review_comment_message IS NOT NULL AND trim(review_comment_message, ' ') <> '') AS reviews_with_message,
       count(*) FILTER (WHERE review_comment_title IS NOT NULL AND trim(review_comment_title, ' ') <> '') AS reviews_with_title
FROM order_reviews
