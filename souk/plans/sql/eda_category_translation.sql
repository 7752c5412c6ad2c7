SELECT p.product_category_name, t.column2, count(*) AS product_count
FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.column1 GROUP BY 1, 2
