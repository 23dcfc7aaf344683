, account_owner AS (
    SELECT customer_id, arg_min(customer_unique_id, src_line) AS customer_unique_id FROM shop_customers GROUP BY customer_id
),
linked AS (
    SELECT a.customer_unique_id, MAX(o.order_purchase_timestamp) AS last_ts, COUNT(*) AS n_orders, SUM(t.total_order_value) AS lines_spent
    FROM stg_orders o JOIN account_owner a ON a.customer_id = o.customer_id
    LEFT JOIN order_totals t ON t.order_id = o.order_id
    GROUP BY a.customer_unique_id
),
linked_base AS (
    SELECT d.customer_sk, l.customer_unique_id,
        CAST(trunc((epoch_us(TIMESTAMP '2024-01-01 00:00:00') - epoch_us(CAST(CAST(l.last_ts AS DATE) AS TIMESTAMP))) / 86400000000) AS INTEGER) AS recency_days,
        CAST(l.n_orders AS BIGINT) AS frequency_count, CAST(l.lines_spent AS DECIMAL(18,2)) AS monetary_value
    FROM linked l JOIN dim_customers d ON d.customer_unique_id = l.customer_unique_id
),
linked_tiles AS (
    SELECT *,
        ntile(5) OVER (ORDER BY recency_days, customer_unique_id) AS r,
        ntile(5) OVER (ORDER BY frequency_count DESC, customer_unique_id) AS f,
        ntile(5) OVER (ORDER BY monetary_value DESC NULLS LAST, customer_unique_id) AS m
    FROM linked_base
)
SELECT customer_sk, customer_unique_id, recency_days, frequency_count, monetary_value,
    r || '-' || f || '-' || m AS rfm_score,
    CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
         WHEN r >= 4 AND f >= 4 THEN 'Loyal'
         WHEN r >= 4 AND m >= 4 THEN 'Potential'
         WHEN f >= 4 AND m >= 4 THEN 'At Risk'
         WHEN r >= 4 THEN 'Need Activation'
         WHEN f >= 4 OR m >= 4 THEN 'Cant Lose Them'
         WHEN r <= 2 THEN 'Lost'
         ELSE 'Others' END AS rfm_segment,
    CAST(NULL AS VARCHAR) AS risk_level
FROM linked_tiles
