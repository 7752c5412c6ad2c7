SELECT count(*) FILTER (WHERE order_approved_at < order_purchase_timestamp OR order_delivered_carrier_date < order_purchase_timestamp
    OR order_delivered_customer_date < order_purchase_timestamp OR order_delivered_customer_date < order_delivered_carrier_date) AS invalid_order_sequence_rows
FROM shop_orders
