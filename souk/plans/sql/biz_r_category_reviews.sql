WITH os AS (SELECT order_id, avg(review_score) AS s FROM review_rows WHERE review_score IS NOT NULL GROUP BY order_id)
SELECT p.category_key, p.product_category_name, p.product_category_name_english, count(*) AS item_count,
       CAST(sum(i.item_gross_value) AS DECIMAL(18,2)) AS item_value, count(os.s) AS reviewed_item_count,
       CAST(CAST(round(avg(os.s), 6) AS DECIMAL(18,6)) AS DECIMAL(18,2)) AS average_review_score
FROM item_rows i JOIN product_rows p ON i.product_id = p.product_id LEFT JOIN os ON i.order_id = os.order_id
WHERE p.category_key IS NOT NULL
GROUP BY 1, 2, 3
