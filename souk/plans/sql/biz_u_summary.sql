SELECT metric_name, CAST(metric_value AS DECIMAL(18,2)) AS metric_value FROM (
  SELECT 'Orders' AS metric_name, CAST(total_orders AS DECIMAL(18,6)) AS metric_value FROM vw_executive_kpis
  UNION ALL SELECT 'Unique Customers', unique_customers FROM vw_executive_kpis
  UNION ALL SELECT 'Delivered Orders', delivered_orders FROM vw_executive_kpis
  UNION ALL SELECT 'Cancelled Orders', cancelled_orders FROM vw_executive_kpis
  UNION ALL SELECT 'Order Items', total_order_items FROM vw_executive_kpis
  UNION ALL SELECT 'Item Value', total_item_value FROM vw_executive_kpis
  UNION ALL SELECT 'Freight Value', total_freight_value FROM vw_executive_kpis
  UNION ALL SELECT 'Payment Value', total_payment_value FROM vw_executive_kpis
  UNION ALL SELECT 'Reviews', total_reviews FROM vw_executive_kpis
  UNION ALL SELECT 'Average Review Score', average_review_score FROM vw_executive_kpis)
