WITH sales AS (
    SELECT i.order_id, i.price, i.freight_value, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month_start, o.customer_state,
           coalesce(p.product_category_name_english, p.product_category_name) AS category
    FROM item_rows i LEFT JOIN orders_with_customer o ON i.order_id = o.order_id LEFT JOIN product_rows p ON i.product_id = p.product_id
)
SELECT month_start, customer_state, category, CAST(grouping(month_start) AS INTEGER) AS all_months, CAST(grouping(customer_state) AS INTEGER) AS all_states,
       CAST(grouping(category) AS INTEGER) AS all_categories, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
       CAST(coalesce(sum(price), 0) AS DECIMAL(18,2)) AS item_value, CAST(coalesce(sum(freight_value), 0) AS DECIMAL(18,2)) AS freight_value
FROM sales GROUP BY CUBE (month_start, customer_state, category)
