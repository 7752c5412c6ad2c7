SELECT * FROM vw_monthly_sales ORDER BY month_start LIMIT 20
