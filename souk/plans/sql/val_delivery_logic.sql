SELECT 'Delivered order missing delivery date' AS check_name,
       count(*) FILTER (WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL) AS issue_count FROM order_rows
UNION ALL SELECT 'Non-delivered order has delivered date', count(*) FILTER (WHERE order_status <> 'delivered' AND order_delivered_customer_date IS NOT NULL) FROM order_rows
UNION ALL SELECT 'Delivery date before purchase date', count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) FROM order_rows
UNION ALL SELECT 'Estimated date before purchase date', count(*) FILTER (WHERE order_estimated_delivery_date < order_purchase_timestamp) FROM order_rows
