SELECT * FROM customer_risk_scoring
