SELECT CAST(COUNT(*) AS BIGINT) AS invalid_order_count FROM stg_orders
WHERE order_delivered_customer_date < order_purchase_timestamp OR order_approved_at < order_purchase_timestamp
