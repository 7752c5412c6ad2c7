SELECT count(*) AS category_rows, count(DISTINCT product_category_name) AS distinct_portuguese_names,
       count(DISTINCT product_category_name_english) AS distinct_english_names
FROM dim_category
