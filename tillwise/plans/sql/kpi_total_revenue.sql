SELECT CAST(SUM(total_revenue) AS DECIMAL(18,2)) AS total_revenue FROM monthly_revenue
