SELECT count(*) AS products_without_translation FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.column1
WHERE p.product_category_name IS NOT NULL AND t.column1 IS NULL
