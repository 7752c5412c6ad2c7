SELECT 'orders_to_customers' AS check_name, count(*) AS orphan_rows FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM shoppers c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'items_to_orders', count(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL SELECT 'items_to_products', count(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
UNION ALL SELECT 'items_to_sellers', count(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id)
UNION ALL SELECT 'payments_to_orders', count(*) FROM order_payments p WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id)
UNION ALL SELECT 'reviews_to_orders', count(*) FROM order_reviews r WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = r.order_id)
UNION ALL SELECT 'products_to_translation', count(*) FROM products p WHERE p.product_category_name IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM category_translation t WHERE t.column1 = p.product_category_name)
