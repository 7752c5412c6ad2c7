SELECT 'fact_order_duplicate_order_id' AS check_name, count(*) AS duplicate_groups
FROM (SELECT order_id FROM fact_order GROUP BY order_id HAVING count(*) > 1)
UNION ALL SELECT 'fact_order_item_duplicate_grain', count(*)
FROM (SELECT order_id, order_item_id FROM fact_order_item GROUP BY order_id, order_item_id HAVING count(*) > 1)
UNION ALL SELECT 'fact_payment_duplicate_grain', count(*)
FROM (SELECT order_id, payment_sequential FROM fact_payment GROUP BY order_id, payment_sequential HAVING count(*) > 1)
UNION ALL SELECT 'fact_review_duplicate_grain', count(*)
FROM (SELECT review_id, order_id FROM fact_review GROUP BY review_id, order_id HAVING count(*) > 1)
