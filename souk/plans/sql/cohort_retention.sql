WITH bought AS (
    SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month_start
    FROM orders_with_customer WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
dated AS (
    SELECT *, min(month_start) OVER (PARTITION BY customer_unique_id) AS cohort_month FROM bought
),
sizes AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM dated GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month_start) AS INTEGER) AS months_since_first, any_value(cohort_size) AS cohort_size,
       count(*) AS active_persons, CAST(round(100.0 * count(*) / any_value(cohort_size), 2) AS DECIMAL(9,2)) AS retention_pct
FROM dated JOIN sizes USING (cohort_month) GROUP BY cohort_month, month_start
