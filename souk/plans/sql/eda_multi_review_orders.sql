WITH r AS (SELECT order_id, count(DISTINCT review_id) FILTER (WHERE true) AS n FROM (SELECT DISTINCT order_id, review_id FROM order_reviews WHERE order_id IS NOT NULL) GROUP BY order_id)
SELECT count(*) FILTER (WHERE n > 1) AS orders_with_multiple_reviews FROM r
