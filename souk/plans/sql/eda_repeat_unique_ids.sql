SELECT customer_unique_id, count(*) AS customer_id_count FROM shoppers GROUP BY customer_unique_id HAVING count(*) > 1
