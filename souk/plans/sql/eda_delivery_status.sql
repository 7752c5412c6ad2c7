SELECT CASE WHEN order_delivered_customer_date IS NULL THEN 'Not delivered'
            WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 'Late' ELSE 'On time' END AS delivery_status,
       count(*) AS orders
FROM shop_orders GROUP BY 1
