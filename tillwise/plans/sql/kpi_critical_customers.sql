SELECT CAST(COUNT(DISTINCT CASE WHEN risk_category = 'CRITICAL' THEN customer_sk END) AS BIGINT) AS critical_customers FROM customer_risk_scoring
