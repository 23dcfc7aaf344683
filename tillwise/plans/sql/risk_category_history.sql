-- Every customer judged anew at every month start, from the orders placed before it.
SELECT a.snapshot_date, b.risk_category AS previous_category, a.risk_category, COUNT(*) AS customers FROM (
    SELECT snapshot_date, customer_unique_id,
        CASE WHEN idle > 90 AND spent > 500 THEN 'CRITICAL' WHEN idle > 90 THEN 'HIGH' WHEN idle > 60 THEN 'MEDIUM' WHEN idle > 30 THEN 'LOW' ELSE 'VERY_LOW' END AS risk_category
    FROM (
        SELECT snapshot_date, customer_unique_id, date_diff('day', CAST(MAX(order_purchase_timestamp) AS DATE), snapshot_date) AS idle, SUM(COALESCE(total_order_value, 0)) AS spent
        FROM (SELECT CAST(unnest(generate_series(DATE '2000-01-01', DATE '2024-01-01', INTERVAL 1 MONTH)) AS DATE) AS snapshot_date)
        JOIN customer_orders ON order_purchase_timestamp < snapshot_date
        GROUP BY snapshot_date, customer_unique_id)
) a LEFT JOIN (
    SELECT CAST(snapshot_date + INTERVAL 1 MONTH AS DATE) AS snapshot_date, customer_unique_id,
        CASE WHEN idle > 90 AND spent > 500 THEN 'CRITICAL' WHEN idle > 90 THEN 'HIGH' WHEN idle > 60 THEN 'MEDIUM' WHEN idle > 30 THEN 'LOW' ELSE 'VERY_LOW' END AS risk_category
    FROM (
        SELECT snapshot_date, customer_unique_id, date_diff('day', CAST(MAX(order_purchase_timestamp) AS DATE), snapshot_date) AS idle, SUM(COALESCE(total_order_value, 0)) AS spent
        FROM (SELECT CAST(unnest(generate_series(DATE '2000-01-01', DATE '2024-01-01', INTERVAL 1 MONTH)) AS DATE) AS snapshot_date)
        JOIN customer_orders ON order_purchase_timestamp < snapshot_date
        GROUP BY snapshot_date, customer_unique_id)
) b USING (snapshot_date, customer_unique_id)
GROUP BY ALL
