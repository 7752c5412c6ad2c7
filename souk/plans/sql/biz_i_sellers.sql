SELECT seller_id, seller_city, seller_state, item_count, order_count, total_item_value, total_freight_value,
       average_item_price, seller_activity_band
FROM vw_seller_performance ORDER BY total_item_value DESC, seller_key ASC LIMIT 25
