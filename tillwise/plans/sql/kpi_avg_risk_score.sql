SELECT CAST(AVG(risk_score) AS DOUBLE) AS avg_risk_score FROM customer_risk_scoring
