SELECT i.*, p.payment_total FROM
  (SELECT CAST(coalesce(sum(coalesce(price, 0)), 0) AS DECIMAL(18,2)) AS item_price_total,
          CAST(coalesce(sum(coalesce(freight_value, 0)), 0) AS DECIMAL(18,2)) AS freight_total,
          CAST(coalesce(sum(coalesce(item_gross_value, 0)), 0) AS DECIMAL(18,2)) AS item_gross_total FROM fact_order_item) i,
  (SELECT CAST(coalesce(sum(coalesce(payment_value, 0)), 0) AS DECIMAL(18,2)) AS payment_total FROM fact_payment) p
