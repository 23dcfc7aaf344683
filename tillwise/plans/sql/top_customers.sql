SELECT CAST(row_number() OVER (ORDER BY lifetime_value DESC, customer_unique_id) AS INTEGER) AS rank, customer_unique_id, lifetime_value
FROM customer_risk_scoring ORDER BY lifetime_value DESC, customer_unique_id LIMIT 10
