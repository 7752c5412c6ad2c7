SELECT fo.order_id, dd.full_date, dd.calendar_year, dd.calendar_month, dc.customer_city, dc.customer_state,
       p.product_category_name_english, s.seller_city, s.seller_state, foi.price, foi.freight_value, foi.item_gross_value
FROM fact_order fo
LEFT JOIN dim_date dd ON fo.purchase_date_key = dd.date_key
LEFT JOIN dim_customer dc ON fo.customer_key = dc.customer_key
LEFT JOIN fact_order_item foi ON fo.order_id = foi.order_id
LEFT JOIN dim_product p ON foi.product_key = p.product_key
LEFT JOIN dim_seller s ON foi.seller_key = s.seller_key
ORDER BY fo.order_purchase_timestamp DESC NULLS LAST, fo.order_key ASC, foi.order_item_key ASC NULLS FIRST LIMIT 20
