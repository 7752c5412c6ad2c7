SELECT calendar_year, calendar_month, item_value, order_count,
       lag(item_value, 12) OVER (ORDER BY calendar_year, calendar_month) AS previous_year_item_value,
       CAST(round(100.0 * (item_value - lag(item_value, 12) OVER (ORDER BY calendar_year, calendar_month))
             / NULLIF(lag(item_value, 12) OVER (ORDER BY calendar_year, calendar_month), 0), 2) AS DECIMAL(10,2)) AS yoy_item_value_growth_pct
FROM vw_monthly_sales
