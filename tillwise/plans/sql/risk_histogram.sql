SELECT bin, CAST(bin * 0.2 AS DECIMAL(6,1)) AS bin_start, CAST(bin * 0.2 + 0.2 AS DECIMAL(6,1)) AS bin_end, CAST(COUNT(*) AS BIGINT) AS customers
FROM (SELECT CAST(floor(CAST(risk_score AS DECIMAL(10,2)) * 5) AS INTEGER) AS bin FROM customer_risk_scoring)
GROUP BY bin
