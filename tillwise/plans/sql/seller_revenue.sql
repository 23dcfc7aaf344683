SELECT seller_id, lines, orders, total_revenue,
    CAST(row_number() OVER (ORDER BY total_revenue DESC, seller_id) AS BIGINT) AS revenue_rank
FROM (SELECT seller_id, CAST(COUNT(*) AS BIGINT) AS lines, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
        CAST(SUM(item_total_value) AS DECIMAL(18,2)) AS total_revenue
      FROM stg_order_items GROUP BY seller_id)
