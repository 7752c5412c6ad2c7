WITH pairs AS (
  SELECT coalesce(t.column2, p.product_category_name, '[NO CATEGORY]') AS category, o.order_id, r.review_score
  FROM order_items oi JOIN shop_orders o ON oi.order_id = o.order_id JOIN products p ON oi.product_id = p.product_id
  LEFT JOIN category_translation t ON p.product_category_name = t.column1 LEFT JOIN order_reviews r ON o.order_id = r.order_id)
SELECT category, count(DISTINCT order_id) AS orders, CAST(round(avg(review_score), 2) AS DECIMAL(18,2)) AS avg_review_score
FROM pairs GROUP BY category HAVING count(DISTINCT order_id) >= 100 ORDER BY avg_review_score ASC NULLS FIRST, category ASC LIMIT 50
