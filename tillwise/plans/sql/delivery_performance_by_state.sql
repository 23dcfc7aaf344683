SELECT d.customer_state, CAST(COUNT(*) AS BIGINT) AS delivered_orders, CAST(AVG(s.days_to_delivery) AS DOUBLE) AS avg_days_to_delivery,
    CAST(COUNT(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS BIGINT) AS late_orders
FROM fct_sales s JOIN dim_customers d ON d.customer_sk = s.customer_sk JOIN stg_orders o ON o.order_id = s.order_id
WHERE s.is_delivered = 1
GROUP BY d.customer_state
