SELECT product_category_name, count(*) AS products FROM products GROUP BY product_category_name
