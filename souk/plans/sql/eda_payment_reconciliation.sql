WITH it AS (SELECT order_id, CAST(sum(coalesce(CAST(price AS DECIMAL(18,2)), 0) + coalesce(CAST(freight_value AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS item_plus_freight
            FROM order_items GROUP BY order_id),
     pt AS (SELECT order_id, CAST(sum(coalesce(CAST(payment_value AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS payment_value FROM order_payments GROUP BY order_id),
     r AS (SELECT it.order_id, it.item_plus_freight, pt.payment_value, CAST(pt.payment_value - it.item_plus_freight AS DECIMAL(18,2)) AS difference
           FROM it JOIN pt ON it.order_id = pt.order_id)
SELECT count(*) AS comparable_orders, CAST(round(avg(difference), 2) AS DECIMAL(18,2)) AS avg_payment_minus_item_value,
       count(*) FILTER (WHERE abs(difference) <= 0.01) AS approximately_equal_orders,
       count(*) FILTER (WHERE difference > 0.01) AS payment_above_item_value,
       count(*) FILTER (WHERE difference < -0.01) AS payment_below_item_value FROM r
