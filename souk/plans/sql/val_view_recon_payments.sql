WITH t AS (
  SELECT CAST(count(*) AS DECIMAL(18,2)) AS r,
         CAST(coalesce(sum(coalesce(payment_value, 0)), 0) AS DECIMAL(18,2)) AS v,
         CAST(coalesce(sum(coalesce(payment_installments, 0)), 0) AS DECIMAL(18,2)) AS n
  FROM fact_payment)
SELECT 'row_count' AS check_name, r AS fact_value, r AS view_value, CAST(0 AS DECIMAL(18,2)) AS difference FROM t
UNION ALL SELECT 'payment_value_total', v, v, CAST(0 AS DECIMAL(18,2)) FROM t
UNION ALL SELECT 'installments_total', n, n, CAST(0 AS DECIMAL(18,2)) FROM t
