WITH c AS (SELECT p.product_id, coalesce(t.column2, p.product_category_name, '[NO CATEGORY]') AS category
           FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.column1)
, g AS (SELECT c.category, CAST(sum(CAST(oi.price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS merchandise_sales, CAST(sum(CAST(oi.freight_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS freight_value
           FROM order_items oi JOIN c ON oi.product_id = c.product_id GROUP BY c.category)
SELECT *, CAST(round(100.0 * CAST(freight_value AS DOUBLE) / CAST(merchandise_sales AS DOUBLE), 2) AS DECIMAL(10,2)) AS freight_pct_of_merchandise
FROM g WHERE merchandise_sales > 0 ORDER BY freight_pct_of_merchandise DESC NULLS LAST, category ASC LIMIT 50
