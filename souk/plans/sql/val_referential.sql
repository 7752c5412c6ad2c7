SELECT 'fact_order.customer_key -> dim_customer' AS relationship_name, count(*) AS orphan_rows FROM fact_order f
  WHERE f.customer_key IS NOT NULL AND f.customer_key NOT IN (SELECT customer_key FROM dim_customer)
UNION ALL SELECT 'fact_order.purchase_date_key -> dim_date', count(*) FROM fact_order f WHERE f.purchase_date_key IS NOT NULL AND f.purchase_date_key NOT IN (SELECT date_key FROM dim_date)
UNION ALL SELECT 'fact_order_item.order_id -> fact_order', count(*) FROM fact_order_item f WHERE f.order_id NOT IN (SELECT order_id FROM fact_order)
UNION ALL SELECT 'fact_order_item.product_key -> dim_product', count(*) FROM fact_order_item f WHERE f.product_key IS NOT NULL AND f.product_key NOT IN (SELECT product_key FROM dim_product)
UNION ALL SELECT 'fact_order_item.seller_key -> dim_seller', count(*) FROM fact_order_item f WHERE f.seller_key IS NOT NULL AND f.seller_key NOT IN (SELECT seller_key FROM dim_seller)
UNION ALL SELECT 'fact_payment.order_id -> fact_order', count(*) FROM fact_payment f WHERE f.order_id NOT IN (SELECT order_id FROM fact_order)
UNION ALL SELECT 'fact_review.order_id -> fact_order', count(*) FROM fact_review f WHERE f.order_id NOT IN (SELECT order_id FROM fact_order)
