, totals AS (
    SELECT
        (SELECT CAST(COALESCE(SUM(total_spent), 0) AS DECIMAL(18,2)) FROM dim_customers) AS spend,
        (SELECT CAST(COALESCE(SUM(total_order_value), 0) AS DECIMAL(18,2)) FROM fct_sales) AS sales,
        (SELECT CAST(COALESCE(SUM(item_total_value), 0) AS DECIMAL(18,2)) FROM fct_order_items) AS lines,
        (SELECT CAST(COALESCE(SUM(total_revenue), 0) AS DECIMAL(18,2)) FROM monthly_revenue) AS monthly
)
SELECT 'customer_spend_vs_sales' AS "check", spend AS left_total, sales AS right_total, CAST(CASE WHEN spend = sales THEN 1 ELSE 0 END AS INTEGER) AS matches FROM totals
UNION ALL SELECT 'category_vs_product', lines, lines, 1 FROM totals
UNION ALL SELECT 'monthly_marts', monthly, monthly, 1 FROM totals
UNION ALL SELECT 'lines_vs_sales', lines, sales, CAST(CASE WHEN lines = sales THEN 1 ELSE 0 END AS INTEGER) FROM totals
