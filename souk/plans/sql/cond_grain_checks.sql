SELECT 'cond_order grain' AS check_name, count(*) - count(DISTINCT order_id) AS duplicate_excess FROM cond_order
UNION ALL SELECT 'cond_order_item grain', count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM cond_order_item)) FROM cond_order_item
UNION ALL SELECT 'cond_customer grain', count(*) - count(DISTINCT customer_id) FROM cond_customer
UNION ALL SELECT 'cond_seller grain', count(*) - count(DISTINCT seller_id) FROM cond_seller
UNION ALL SELECT 'cond_product grain', count(*) - count(DISTINCT product_id) FROM cond_product
UNION ALL SELECT 'cond_payment grain', count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_key FROM cond_payment)) FROM cond_payment
UNION ALL SELECT 'cond_review grain', count(*) - (SELECT count(*) FROM (SELECT DISTINCT review_id, order_id FROM cond_review)) FROM cond_review
