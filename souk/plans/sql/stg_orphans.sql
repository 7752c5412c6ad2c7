SELECT 'orders_without_customer' AS check_name, count(*) AS orphan_rows FROM stg_orders o
  WHERE NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'items_without_order', count(*) FROM stg_order_items i WHERE NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = i.order_id)
UNION ALL SELECT 'items_without_product', count(*) FROM stg_order_items i WHERE NOT EXISTS (SELECT 1 FROM stg_products p WHERE p.product_id = i.product_id)
UNION ALL SELECT 'items_without_seller', count(*) FROM stg_order_items i WHERE NOT EXISTS (SELECT 1 FROM stg_sellers s WHERE s.seller_id = i.seller_id)
UNION ALL SELECT 'payments_without_order', count(*) FROM stg_order_payments p WHERE NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = p.order_id)
UNION ALL SELECT 'reviews_without_order', count(*) FROM stg_order_reviews r WHERE NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = r.order_id)
