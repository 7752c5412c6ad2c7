SELECT count(*) FILTER (WHERE payment_installments <= 0) AS invalid_installment_rows FROM order_payments
