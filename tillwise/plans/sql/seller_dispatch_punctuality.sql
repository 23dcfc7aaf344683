SELECT seller_id, COUNT(*) AS dispatched_lines, COUNT(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS late_lines,
    CAST(COUNT(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS DOUBLE) / COUNT(*) AS late_share
FROM stg_order_items JOIN stg_orders USING (order_id)
WHERE shipping_limit_date IS NOT NULL AND order_delivered_carrier_date IS NOT NULL
GROUP BY seller_id
