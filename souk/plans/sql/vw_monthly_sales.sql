SELECT * FROM vw_monthly_sales
