SELECT 'cond_order' AS table_name, count(*) AS row_count FROM cond_order
UNION ALL SELECT 'cond_order_item', count(*) FROM cond_order_item
UNION ALL SELECT 'cond_customer', count(*) FROM cond_customer
UNION ALL SELECT 'cond_seller', count(*) FROM cond_seller
UNION ALL SELECT 'cond_product', count(*) FROM cond_product
UNION ALL SELECT 'cond_payment', count(*) FROM cond_payment
UNION ALL SELECT 'cond_review', count(*) FROM cond_review
