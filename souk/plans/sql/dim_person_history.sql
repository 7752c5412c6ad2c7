WITH purchases AS (
    SELECT *, row_number() OVER person = 1 OR customer_zip_code_prefix IS DISTINCT FROM lag(customer_zip_code_prefix) OVER person AS opens
    FROM orders_with_customer WHERE customer_unique_id IS NOT NULL
    WINDOW person AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
),
numbered AS (
    SELECT *, CAST(sum(CAST(opens AS INTEGER)) OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id ROWS UNBOUNDED PRECEDING) AS INTEGER) AS period_number
    FROM purchases
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id, period_number ORDER BY order_purchase_timestamp DESC, order_id DESC) AS from_last,
           min(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id, period_number) AS valid_from,
           count(*) OVER (PARTITION BY customer_unique_id, period_number) AS order_count
    FROM numbered
)
SELECT customer_unique_id, period_number, customer_zip_code_prefix, customer_city, customer_state, valid_from,
       lead(valid_from) OVER person AS valid_to, CASE WHEN lead(period_number) OVER person IS NULL THEN 1 ELSE 0 END AS is_current, order_count
FROM placed WHERE from_last = 1
WINDOW person AS (PARTITION BY customer_unique_id ORDER BY period_number)
