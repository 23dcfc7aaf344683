SELECT CAST(SUM(avg_order_value) AS DOUBLE) / COUNT(avg_order_value) AS avg_order_value FROM monthly_revenue
