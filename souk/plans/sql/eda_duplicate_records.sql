SELECT 'orders.order_id' AS key_name, CAST(order_id AS VARCHAR) AS key_value, count(*) AS row_count FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'customers.customer_id' AS key_name, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS row_count FROM shoppers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'products.product_id' AS key_name, CAST(product_id AS VARCHAR) AS key_value, count(*) AS row_count FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'sellers.seller_id' AS key_name, CAST(seller_id AS VARCHAR) AS key_value, count(*) AS row_count FROM sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1
UNION ALL SELECT 'translation.column1' AS key_name, CAST(column1 AS VARCHAR) AS key_value, count(*) AS row_count FROM category_translation WHERE column1 IS NOT NULL GROUP BY column1 HAVING count(*) > 1
