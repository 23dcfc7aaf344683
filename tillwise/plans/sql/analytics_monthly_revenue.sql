SELECT * FROM monthly_revenue ORDER BY year_month
