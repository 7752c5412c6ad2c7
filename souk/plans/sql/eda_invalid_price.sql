SELECT count(*) FILTER (WHERE price <= 0) AS invalid_price_rows FROM order_items
