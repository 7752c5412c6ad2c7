WITH per_order AS (SELECT order_id, sum(item_gross_value) AS value FROM item_rows GROUP BY order_id),
p AS (
  SELECT customer_unique_id, date_diff('day', CAST(max(order_purchase_timestamp) AS DATE), (SELECT CAST(max(order_purchase_timestamp) AS DATE) FROM order_rows)) AS days_since_last,
         count(*) AS order_count, CAST(coalesce(sum(value), 0) AS DECIMAL(18,2)) AS total_value
  FROM orders_with_customer LEFT JOIN per_order USING (order_id) WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id)
SELECT customer_unique_id, days_since_last, order_count, total_value,
       1 + 5 * (rank() OVER (ORDER BY days_since_last DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total_value) - 1) // count(*) OVER () AS value_score
FROM p
