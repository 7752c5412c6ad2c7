SELECT count(*) FILTER (WHERE payment_value < 0) AS invalid_payment_rows FROM order_payments
