SELECT category_key, product_category_name, product_category_name_english FROM dim_category ORDER BY category_key LIMIT 20
