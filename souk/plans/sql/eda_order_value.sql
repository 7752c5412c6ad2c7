SELECT order_id, count(*) AS item_rows, CAST(sum(coalesce(CAST(price AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS merchandise_value,
       CAST(sum(coalesce(CAST(freight_value AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS freight_value,
       CAST(sum(coalesce(CAST(price AS DECIMAL(18,2)), 0)) + sum(coalesce(CAST(freight_value AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS item_plus_freight_value
FROM order_items GROUP BY order_id
