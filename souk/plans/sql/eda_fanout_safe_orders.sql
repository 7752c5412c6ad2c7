WITH o AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_id IS NOT NULL),
  i AS (SELECT order_id, CAST(sum(coalesce(CAST(price AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS item_sales, CAST(sum(coalesce(CAST(freight_value AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS freight FROM order_items GROUP BY order_id),
  p AS (SELECT order_id, CAST(sum(coalesce(CAST(payment_value AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS payment_value FROM order_payments GROUP BY order_id),
  r AS (SELECT order_id, CAST(round(avg(review_score), 2) AS DECIMAL(18,2)) AS avg_review_score, count(*) AS review_count FROM order_reviews GROUP BY order_id)
SELECT o.order_id, i.item_sales, i.freight, p.payment_value, r.avg_review_score, r.review_count
FROM o LEFT JOIN i ON o.order_id = i.order_id LEFT JOIN p ON o.order_id = p.order_id LEFT JOIN r ON o.order_id = r.order_id
ORDER BY i.item_sales DESC NULLS LAST, o.order_id ASC LIMIT 100
