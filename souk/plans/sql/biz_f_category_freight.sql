SELECT product_category_name, product_category_name_english, item_value, freight_value,
       CAST(round(100.0 * CAST(freight_value AS DOUBLE) / NULLIF(CAST(item_value AS DOUBLE), 0), 2) AS DECIMAL(10,2)) AS freight_to_item_value_pct
FROM vw_category_performance WHERE item_value > 0 ORDER BY freight_to_item_value_pct DESC, category_key ASC LIMIT 20
