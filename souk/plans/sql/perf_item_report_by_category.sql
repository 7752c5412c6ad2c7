SELECT p.category_key, p.product_category_name, p.product_category_name_english, count(*) AS row_count,
       CAST(sum(i.item_gross_value) AS DECIMAL(18,2)) AS item_gross_value,
       CAST(sum(coalesce(i.freight_value, 0)) AS DECIMAL(18,2)) AS freight_value,
       CAST(CAST(round(avg(i.price), 6) AS DECIMAL(18,6)) AS DECIMAL(18,2)) AS average_price
FROM item_rows i LEFT JOIN product_rows p ON i.product_id = p.product_id
GROUP BY 1, 2, 3
