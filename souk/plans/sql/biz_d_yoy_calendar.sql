SELECT a.calendar_year, a.calendar_month, a.item_value, a.order_count, b.item_value AS previous_year_item_value,
       CAST(round(100.0 * (a.item_value - b.item_value) / NULLIF(b.item_value, 0), 2) AS DECIMAL(10,2)) AS yoy_item_value_growth_pct
FROM vw_monthly_sales a LEFT JOIN vw_monthly_sales b ON b.calendar_year = a.calendar_year - 1 AND b.calendar_month = a.calendar_month
