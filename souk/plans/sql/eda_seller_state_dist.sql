SELECT seller_state, count(*) AS sellers FROM sellers GROUP BY seller_state
