SELECT min(product_weight_g) AS min_weight_g, CAST(round(avg(CAST(product_weight_g AS DECIMAL(18,2))), 6) AS DECIMAL(18,6)) AS avg_weight_g, max(product_weight_g) AS max_weight_g,
       min(product_length_cm) AS min_length_cm, CAST(round(avg(CAST(product_length_cm AS DECIMAL(18,2))), 6) AS DECIMAL(18,6)) AS avg_length_cm, max(product_length_cm) AS max_length_cm,
       min(product_height_cm) AS min_height_cm, CAST(round(avg(CAST(product_height_cm AS DECIMAL(18,2))), 6) AS DECIMAL(18,6)) AS avg_height_cm, max(product_height_cm) AS max_height_cm,
       min(product_width_cm) AS min_width_cm, CAST(round(avg(CAST(product_width_cm AS DECIMAL(18,2))), 6) AS DECIMAL(18,6)) AS avg_width_cm, max(product_width_cm) AS max_width_cm
FROM products
