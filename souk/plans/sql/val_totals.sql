SELECT 'item_gross_value' AS check_name, CAST(coalesce(sum(item_gross_value), 0) AS DECIMAL(18,2)) AS total_value FROM item_rows
UNION ALL SELECT 'freight_value', CAST(coalesce(sum(coalesce(freight_value, 0)), 0) AS DECIMAL(18,2)) FROM item_rows
UNION ALL SELECT 'payment_value', CAST(coalesce(sum(coalesce(payment_value, 0)), 0) AS DECIMAL(18,2)) FROM payment_rows
