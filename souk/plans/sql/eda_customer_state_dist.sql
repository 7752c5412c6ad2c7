SELECT customer_state, count(*) AS customers FROM shoppers GROUP BY customer_state
