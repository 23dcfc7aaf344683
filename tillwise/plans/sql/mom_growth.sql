SELECT c.year_month, c.total_revenue, p.total_revenue AS prev_revenue,
    CASE WHEN p.total_revenue <> 0 THEN (CAST(c.total_revenue AS DOUBLE) - CAST(p.total_revenue AS DOUBLE)) / CAST(p.total_revenue AS DOUBLE) * 100 END AS growth_pct
FROM monthly_revenue c
LEFT JOIN monthly_revenue p ON p.year_month = strftime(CAST(c.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
ORDER BY c.year_month
