SELECT count(*) FILTER (WHERE freight_value < 0) AS invalid_freight_rows FROM order_items
