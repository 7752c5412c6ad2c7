SELECT 'fact_order.order_id' AS grain_name, count(*) - count(DISTINCT order_id) AS duplicate_excess_rows FROM fact_order
UNION ALL SELECT 'fact_order_item.order_id+order_item_id', count(*) - count(DISTINCT (order_id, order_item_id)) FROM fact_order_item
UNION ALL SELECT 'fact_payment.order_id+payment_sequential', count(*) - count(DISTINCT (order_id, payment_sequential)) FROM fact_payment
UNION ALL SELECT 'fact_review.review_id', count(*) - count(DISTINCT review_id) FROM fact_review
