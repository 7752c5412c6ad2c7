SELECT f.product_key, p.product_id, count(*) AS item_count,
       CAST(sum(coalesce(f.price, 0)) AS DECIMAL(18,2)) AS total_price,
       CAST(sum(coalesce(f.freight_value, 0)) AS DECIMAL(18,2)) AS total_freight,
       CAST(sum(f.item_gross_value) AS DECIMAL(18,2)) AS total_item_gross_value,
       CAST(CAST(round(avg(f.price), 6) AS DECIMAL(18,6)) AS DECIMAL(18,2)) AS average_price
FROM fact_order_item f LEFT JOIN dim_product p ON f.product_key = p.product_key
GROUP BY f.product_key, p.product_id
