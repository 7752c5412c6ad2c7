WITH o AS (SELECT DISTINCT order_id, CASE WHEN order_delivered_customer_date IS NULL THEN 'Not delivered'
            WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 'Late' ELSE 'On time' END AS delivery_status
           FROM shop_orders WHERE order_id IS NOT NULL)
SELECT o.delivery_status, count(*) AS reviews, CAST(round(avg(r.review_score), 6) AS DECIMAL(18,6)) AS avg_review_score
FROM order_reviews r JOIN o ON r.order_id = o.order_id GROUP BY 1
