SELECT * FROM vw_category_performance ORDER BY item_value DESC, category_key ASC LIMIT 20
