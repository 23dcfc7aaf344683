, spend_cuts AS (
    SELECT quantile_cont(CAST(total_spent AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(total_spent AS DOUBLE), 0.5) AS p50,
        quantile_cont(CAST(total_spent AS DOUBLE), 0.75) AS p75
    FROM dim_customers WHERE total_orders > 0
),
tiers AS (
    SELECT d.customer_unique_id,
        CASE WHEN d.last_order_date IS NULL THEN 'none'
             WHEN trunc((epoch_us(TIMESTAMP '2024-01-01 00:00:00') - epoch_us(CAST(d.last_order_date AS TIMESTAMP))) / 86400000000) <= 30 THEN 'low'
             WHEN trunc((epoch_us(TIMESTAMP '2024-01-01 00:00:00') - epoch_us(CAST(d.last_order_date AS TIMESTAMP))) / 86400000000) <= 60 THEN 'medium'
             WHEN trunc((epoch_us(TIMESTAMP '2024-01-01 00:00:00') - epoch_us(CAST(d.last_order_date AS TIMESTAMP))) / 86400000000) <= 90 THEN 'elevated'
             ELSE 'high' END AS recency_tier,
        CASE WHEN d.total_orders = 0 THEN 'none' WHEN d.total_orders = 1 THEN 'low' WHEN d.total_orders <= 4 THEN 'medium' ELSE 'high' END AS frequency_tier,
        CASE WHEN d.total_orders = 0 THEN 'none'
             WHEN CAST(d.total_spent AS DOUBLE) >= c.p75 THEN 'top'
             WHEN CAST(d.total_spent AS DOUBLE) >= c.p50 THEN 'upper_mid'
             WHEN CAST(d.total_spent AS DOUBLE) >= c.p25 THEN 'lower_mid'
             ELSE 'bottom' END AS spend_tier
    FROM dim_customers d, spend_cuts c
)
SELECT * FROM tiers
