SELECT * FROM vw_state_performance ORDER BY item_value DESC NULLS LAST, customer_state ASC NULLS FIRST LIMIT 20
