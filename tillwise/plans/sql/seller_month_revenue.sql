SELECT i.seller_id, strftime(o.order_purchase_timestamp, '%Y-%m') AS year_month,
    CAST(SUM(i.item_total_value) AS DECIMAL(18,2)) AS total_revenue, CAST(COUNT(*) AS BIGINT) AS lines,
    CAST(COUNT(DISTINCT i.order_id) AS BIGINT) AS orders
FROM stg_order_items i JOIN stg_orders o ON o.order_id = i.order_id
GROUP BY 1, 2
