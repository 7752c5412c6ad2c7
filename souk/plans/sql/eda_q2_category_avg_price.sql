WITH c AS (SELECT p.product_id, coalesce(t.column2, p.product_category_name, '[NO CATEGORY]') AS category
           FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.column1)
SELECT c.category, count(*) AS item_rows, CAST(round(avg(CAST(oi.price AS DECIMAL(18,2))), 6) AS DECIMAL(18,6)) AS avg_item_price, CAST(sum(CAST(oi.price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS merchandise_sales
FROM order_items oi JOIN c ON oi.product_id = c.product_id GROUP BY c.category HAVING count(*) >= 20
ORDER BY avg_item_price DESC NULLS LAST, category ASC LIMIT 50
