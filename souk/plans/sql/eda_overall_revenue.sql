SELECT CAST(sum(CAST(price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS merchandise_revenue,
       CAST(sum(CAST(freight_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS freight_revenue,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))), 0) + coalesce(sum(CAST(freight_value AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS merchandise_plus_freight
FROM order_items
