SELECT customer_state, count(DISTINCT customer_unique_id) AS estimated_persons FROM stg_customers
WHERE customer_state IS NOT NULL GROUP BY customer_state
