-- The monthly mart computed anew at every month start, from the lines exported before it.
SELECT year_month, known_date, total_revenue, total_orders, revenue_change FROM (
    WITH dates AS (
        SELECT CAST(unnest(generate_series(date_trunc('month', MIN(ingested_at)), date_trunc('month', MAX(ingested_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS known_date
        FROM (SELECT ingested_at FROM shop_orders UNION ALL SELECT ingested_at FROM shop_order_items)
    ), orders_then AS (
        SELECT known_date, o.* FROM dates JOIN orders_parsed o ON o.ingested_at < known_date
        WHERE order_status IN ('delivered', 'shipped', 'approved')
        QUALIFY row_number() OVER (PARTITION BY known_date, order_id ORDER BY src_line) = 1
    ), items_then AS (
        SELECT known_date, i.* FROM items_typed i
        JOIN (SELECT src_line, MIN(ingested_at) AS ingested_at FROM shop_order_items GROUP BY src_line) USING (src_line)
        JOIN dates ON ingested_at < known_date
        WHERE price > 0 AND freight_value >= 0
        QUALIFY row_number() OVER (PARTITION BY known_date, order_id, order_item_id ORDER BY src_line) = 1
    ), values_then AS (
        SELECT known_date, order_id, SUM(price + freight_value) AS value FROM items_then GROUP BY ALL
    ), figures AS (
        SELECT known_date, strftime(order_purchase_timestamp, '%Y-%m') AS year_month, SUM(COALESCE(value, 0)) AS revenue, COUNT(*) AS orders
        FROM orders_then LEFT JOIN values_then USING (known_date, order_id)
        WHERE order_delivered_customer_date IS NOT NULL AND order_purchase_timestamp IS NOT NULL
            AND customer_id IN (SELECT customer_id FROM stg_customers)
        GROUP BY ALL
    ), grid AS (
        SELECT known_date, year_month, COALESCE(revenue, 0) AS revenue, COALESCE(orders, 0) AS orders
        FROM dates CROSS JOIN (SELECT DISTINCT year_month FROM figures) LEFT JOIN figures USING (known_date, year_month)
    )
    SELECT year_month, known_date, CAST(revenue AS DECIMAL(18,2)) AS total_revenue, CAST(orders AS BIGINT) AS total_orders,
        CAST(revenue - COALESCE(LAG(revenue) OVER w, 0) AS DECIMAL(18,2)) AS revenue_change
    FROM grid
    WINDOW w AS (PARTITION BY year_month ORDER BY known_date)
    QUALIFY revenue <> COALESCE(LAG(revenue) OVER w, 0) OR orders <> COALESCE(LAG(orders) OVER w, 0)
)
