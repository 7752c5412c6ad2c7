SELECT count(*) AS products_with_translation FROM products p JOIN category_translation t ON p.product_category_name = t.column1
