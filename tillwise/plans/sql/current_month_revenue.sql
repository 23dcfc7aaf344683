SELECT year_month, total_revenue FROM monthly_revenue ORDER BY year_month DESC LIMIT 1
