WITH c AS (SELECT p.product_id, coalesce(t.column2, p.product_category_name, '[NO CATEGORY]') AS category
           FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.column1)
SELECT oi.product_id, c.category, count(*) AS item_rows, count(DISTINCT oi.order_id) AS orders,
       CAST(sum(CAST(oi.price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS merchandise_sales, CAST(sum(CAST(oi.freight_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS freight_value
FROM order_items oi JOIN c ON oi.product_id = c.product_id GROUP BY oi.product_id, c.category
ORDER BY merchandise_sales DESC NULLS LAST, product_id ASC, category ASC LIMIT 100
