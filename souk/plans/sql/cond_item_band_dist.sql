SELECT c.item_value_band, count(*) AS item_count, CAST(sum(coalesce(f.price, 0)) AS DECIMAL(18,2)) AS item_value
FROM cond_order_item c JOIN fact_order_item f ON c.order_item_key = f.order_item_key GROUP BY c.item_value_band
