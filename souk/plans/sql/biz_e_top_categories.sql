SELECT category_key, product_category_name, product_category_name_english, item_count, order_count, product_count,
       item_value, freight_value, average_item_price
FROM vw_category_performance ORDER BY item_value DESC, category_key ASC LIMIT 20
