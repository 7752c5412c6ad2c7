WITH order_months AS (
    SELECT order_id, min(date_trunc('month', order_purchase_timestamp)) AS month_start FROM stg_orders WHERE order_id IS NOT NULL GROUP BY order_id
),
loaded AS (
    SELECT month_start, 1 AS orders, 0 AS items, 0 AS payments, 0 AS reviews FROM order_months
    UNION ALL SELECT month_start, 0, 1, 0, 0 FROM item_rows LEFT JOIN order_months USING (order_id)
    UNION ALL SELECT month_start, 0, 0, 1, 0 FROM payment_rows LEFT JOIN order_months USING (order_id)
    UNION ALL SELECT month_start, 0, 0, 0, 1 FROM review_rows LEFT JOIN order_months USING (order_id)
)
SELECT CAST(year(month_start) AS INTEGER) AS calendar_year, CAST(month(month_start) AS INTEGER) AS calendar_month,
       sum(orders) AS orders_loaded, sum(items) AS items_loaded, sum(payments) AS payments_loaded, sum(reviews) AS reviews_loaded
FROM loaded GROUP BY ALL
