WITH
o AS (SELECT (SELECT count(*) FROM item_rows i WHERE i.order_id NOT IN (SELECT order_id FROM order_rows))
           + (SELECT count(*) FROM payment_rows p WHERE p.order_id NOT IN (SELECT order_id FROM order_rows))
           + (SELECT count(*) FROM review_rows r WHERE r.order_id NOT IN (SELECT order_id FROM order_rows)) AS orphan_rows),
d AS (SELECT count(*) AS duplicate_order_ids FROM (SELECT order_id FROM fact_order GROUP BY order_id HAVING count(*) > 1)),
m AS (SELECT (SELECT count(*) FROM review_rows WHERE review_score NOT BETWEEN 1 AND 5)
           + (SELECT count(*) FROM item_rows WHERE price < 0 OR freight_value < 0)
           + (SELECT count(*) FROM payment_rows WHERE payment_value <= 0) AS domain_issues),
n AS (SELECT count(*) AS critical_nulls FROM fact_order WHERE order_id IS NULL OR customer_key IS NULL)
SELECT CAST(orphan_rows AS BIGINT) AS orphan_rows, CAST(duplicate_order_ids AS BIGINT) AS duplicate_order_ids,
       CAST(domain_issues AS BIGINT) AS domain_issues, CAST(critical_nulls AS BIGINT) AS critical_nulls,
       CASE WHEN orphan_rows = 0 AND duplicate_order_ids = 0 AND domain_issues = 0 AND critical_nulls = 0
            THEN 'PASS' ELSE 'REVIEW_REQUIRED' END AS validation_status
FROM o, d, m, n
