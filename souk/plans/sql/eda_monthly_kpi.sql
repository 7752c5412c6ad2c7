WITH o AS (SELECT DISTINCT order_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month_start FROM shop_orders WHERE order_id IS NOT NULL),
     it AS (SELECT order_id, sum(coalesce(CAST(price AS DECIMAL(18,2)), 0)) AS m, sum(coalesce(CAST(freight_value AS DECIMAL(18,2)), 0)) AS f FROM order_items GROUP BY order_id),
     g AS (SELECT month_start, count(DISTINCT o.order_id) AS orders, CAST(coalesce(sum(it.m), 0) AS DECIMAL(18,2)) AS merchandise_sales,
                  CAST(coalesce(sum(it.f), 0) AS DECIMAL(18,2)) AS freight_value
           FROM o LEFT JOIN it ON o.order_id = it.order_id WHERE month_start IS NOT NULL GROUP BY month_start)
SELECT month_start, orders, merchandise_sales, freight_value, CAST(merchandise_sales + freight_value AS DECIMAL(18,2)) AS merchandise_plus_freight,
       CAST(round(CAST(merchandise_sales AS DOUBLE) / orders, 2) AS DECIMAL(18,2)) AS merchandise_sales_per_order FROM g
