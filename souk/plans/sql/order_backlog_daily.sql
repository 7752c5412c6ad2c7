WITH o AS (
  SELECT CAST(order_purchase_timestamp AS DATE) AS bought, CAST(order_approved_at AS DATE) AS approved, CAST(order_delivered_carrier_date AS DATE) AS carried,
         CAST(order_delivered_customer_date AS DATE) AS delivered, CAST(order_estimated_delivery_date AS DATE) AS promised
  FROM order_rows
  WHERE coalesce(order_status, '') NOT IN ('canceled', 'unavailable') AND NOT (coalesce(order_status, '') = 'delivered' AND order_delivered_customer_date IS NULL)),
open_days AS (
  SELECT full_date, coalesce(carried <= full_date, false) AS moving, coalesce(approved <= full_date, false) AS paid, coalesce(promised < full_date, false) AS overdue
  FROM dim_date JOIN o ON bought <= full_date AND (delivered IS NULL OR delivered > full_date))
SELECT d.full_date, count(moving) AS open_orders, count(*) FILTER (WHERE NOT moving AND NOT paid) AS awaiting_approval,
       count(*) FILTER (WHERE NOT moving AND paid) AS awaiting_carrier, count(*) FILTER (WHERE moving) AS in_transit, count(*) FILTER (WHERE overdue) AS overdue_orders
FROM dim_date d LEFT JOIN open_days USING (full_date) GROUP BY d.full_date
