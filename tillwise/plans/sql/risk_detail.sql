SELECT CAST(row_number() OVER (ORDER BY r.risk_score DESC NULLS LAST, r.customer_unique_id) AS BIGINT) AS position,
    r.customer_unique_id, d.customer_id, r.days_since_last_purchase, r.risk_score, r.risk_category
FROM customer_risk_scoring r JOIN dim_customers d ON d.customer_sk = r.customer_sk
