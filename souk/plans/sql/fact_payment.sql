SELECT payment_key, order_id, payment_sequential, payment_type, payment_installments, payment_value FROM fact_payment
