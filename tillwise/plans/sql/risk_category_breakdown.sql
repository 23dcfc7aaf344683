SELECT c.risk_category, c.severity, CAST(COALESCE(n.customers, 0) AS BIGINT) AS customers
FROM (VALUES ('CRITICAL', 1), ('HIGH', 2), ('MEDIUM', 3), ('LOW', 4), ('VERY_LOW', 5)) AS c(risk_category, severity)
LEFT JOIN (SELECT risk_category, COUNT(*) AS customers FROM customer_risk_scoring GROUP BY 1) n ON n.risk_category = c.risk_category
ORDER BY c.severity
