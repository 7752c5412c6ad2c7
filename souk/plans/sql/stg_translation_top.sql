SELECT p.product_category_name, t.product_category_name_english, count(*) AS product_count
FROM stg_products p LEFT JOIN stg_category_translation t ON p.product_category_name = t.product_category_name
GROUP BY p.product_category_name, t.product_category_name_english
ORDER BY product_count DESC, p.product_category_name ASC NULLS FIRST, t.product_category_name_english ASC NULLS FIRST LIMIT 100
