SELECT month_start, calendar_year, calendar_month, order_count, customer_count, item_count, item_value, freight_value,
       item_value_per_order
FROM vw_monthly_sales
