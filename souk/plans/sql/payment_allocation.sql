WITH paid AS (SELECT order_id, coalesce(sum(payment_value), 0) AS p FROM payment_rows GROUP BY order_id),
weights AS (
  SELECT *, greatest(item_gross_value, 0) AS w, sum(greatest(item_gross_value, 0)) OVER (PARTITION BY order_id) AS all_w FROM item_rows),
shares AS (
  SELECT order_id, order_item_id, product_id, seller_id, item_gross_value, coalesce(p, 0) AS p,
         CAST(sum(CASE WHEN all_w = 0 THEN 1 ELSE w * 100 END) OVER (PARTITION BY order_id ORDER BY order_item_id ROWS UNBOUNDED PRECEDING) AS HUGEINT) AS so_far,
         CAST(sum(CASE WHEN all_w = 0 THEN 1 ELSE w * 100 END) OVER (PARTITION BY order_id) AS HUGEINT) AS whole
  FROM weights LEFT JOIN paid USING (order_id)),
due AS (
  SELECT *, sign(p) * ((2 * CAST(abs(p) * 100 AS HUGEINT) * so_far + whole) // (2 * whole)) AS cents FROM shares)
SELECT order_id, order_item_id, product_id, seller_id, item_gross_value,
       CAST((cents - lag(cents, 1, 0) OVER (PARTITION BY order_id ORDER BY order_item_id)) / 100.0 AS DECIMAL(18,2)) AS paid_value
FROM due
UNION ALL
SELECT order_id, NULL, NULL, NULL, 0, p FROM paid WHERE order_id NOT IN (SELECT order_id FROM item_rows)
