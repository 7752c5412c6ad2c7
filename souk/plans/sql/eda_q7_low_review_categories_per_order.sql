WITH pairs AS (
  SELECT DISTINCT coalesce(t.column2, p.product_category_name, '[NO CATEGORY]') AS category, oi.order_id
  FROM order_items oi JOIN products p ON oi.product_id = p.product_id
  LEFT JOIN category_translation t ON p.product_category_name = t.column1
  WHERE oi.order_id IN (SELECT order_id FROM shop_orders)),
scores AS (SELECT order_id, avg(CAST(review_score AS DECIMAL(18,2))) AS s FROM order_reviews GROUP BY order_id)
SELECT pairs.category, count(*) AS orders, CAST(CAST(round(avg(scores.s), 6) AS DECIMAL(18,6)) AS DECIMAL(18,2)) AS avg_review_score
FROM pairs LEFT JOIN scores ON pairs.order_id = scores.order_id
GROUP BY pairs.category HAVING count(*) >= 100
ORDER BY avg_review_score ASC NULLS FIRST, pairs.category ASC LIMIT 50
