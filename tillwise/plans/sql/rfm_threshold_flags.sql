SELECT customer_unique_id,
    CAST(CASE WHEN recency_days <= 90 THEN 1 ELSE 0 END AS INTEGER) AS is_recent,
    CAST(CASE WHEN frequency_count >= 2 THEN 1 ELSE 0 END AS INTEGER) AS is_frequent,
    CAST(CASE WHEN CAST(monetary_value AS DOUBLE) >= m.median_value THEN 1 ELSE 0 END AS INTEGER) AS is_high_value,
    m.median_value
FROM customer_rfm, (SELECT CAST(quantile_cont(CAST(monetary_value AS DOUBLE), 0.5) AS DOUBLE) AS median_value FROM customer_rfm) m
