SELECT d.customer_sk, d.customer_unique_id, d.customer_city, d.customer_state, d.total_orders, d.total_spent,
    f.rfm_score, f.rfm_segment, r.risk_score, r.risk_category
FROM dim_customers d
JOIN customer_risk_scoring r ON r.customer_sk = d.customer_sk
LEFT JOIN customer_rfm f ON f.customer_sk = d.customer_sk
WHERE r.risk_category IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW', 'VERY_LOW')
