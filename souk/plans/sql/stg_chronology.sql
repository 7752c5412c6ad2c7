SELECT 'approval_before_purchase' AS check_name, count(*) FILTER (WHERE order_approved_at < order_purchase_timestamp) AS bad_rows FROM stg_orders
UNION ALL SELECT 'carrier_before_purchase', count(*) FILTER (WHERE order_delivered_carrier_date < order_purchase_timestamp) FROM stg_orders
UNION ALL SELECT 'delivery_before_purchase', count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) FROM stg_orders
UNION ALL SELECT 'delivery_before_carrier', count(*) FILTER (WHERE order_delivered_customer_date < order_delivered_carrier_date) FROM stg_orders
