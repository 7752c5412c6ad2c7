SELECT count(*) AS products,
       CAST(round(avg(CAST(product_name_lenght AS DECIMAL(18,2))), 6) AS DECIMAL(18,6)) AS avg_name_length,
       CAST(round(avg(CAST(product_description_lenght AS DECIMAL(18,2))), 6) AS DECIMAL(18,6)) AS avg_description_length,
       CAST(round(avg(CAST(product_photos_qty AS DECIMAL(18,2))), 6) AS DECIMAL(18,6)) AS avg_photo_count,
       CAST(round(avg(CAST(product_weight_g AS DECIMAL(18,2))), 6) AS DECIMAL(18,6)) AS avg_weight_g,
       CAST(round(avg(CAST(product_length_cm AS DECIMAL(18,2))), 6) AS DECIMAL(18,6)) AS avg_length_cm,
       CAST(round(avg(CAST(product_height_cm AS DECIMAL(18,2))), 6) AS DECIMAL(18,6)) AS avg_height_cm,
       CAST(round(avg(CAST(product_width_cm AS DECIMAL(18,2))), 6) AS DECIMAL(18,6)) AS avg_width_cm
FROM products
