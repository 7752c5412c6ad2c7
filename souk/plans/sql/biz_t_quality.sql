SELECT 'Orders with negative delivery days' AS check_name, count(*) FILTER (WHERE delivery_days < 0) AS issue_count FROM order_cond
UNION ALL SELECT 'Orders with negative delivery delay', count(*) FILTER (WHERE delivery_delay_days < 0) FROM order_cond
UNION ALL SELECT 'Order items with negative price', count(*) FILTER (WHERE price < 0) FROM item_rows
UNION ALL SELECT 'Order items with negative freight', count(*) FILTER (WHERE freight_value < 0) FROM item_rows
UNION ALL SELECT 'Payments with non-positive value', count(*) FILTER (WHERE payment_value <= 0) FROM payment_rows
UNION ALL SELECT 'Reviews outside 1-5 score range', count(*) FILTER (WHERE review_score NOT BETWEEN 1 AND 5) FROM review_rows
