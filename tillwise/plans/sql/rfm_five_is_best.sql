SELECT customer_sk, customer_unique_id, recency_days, frequency_count, monetary_value,
    (6 - r) || '-' || (6 - f) || '-' || (6 - m) AS rfm_score,
    CASE WHEN 6 - r >= 4 AND 6 - f >= 4 AND 6 - m >= 4 THEN 'Champions'
         WHEN 6 - r >= 4 AND 6 - f >= 4 THEN 'Loyal'
         WHEN 6 - r >= 4 AND 6 - m >= 4 THEN 'Potential'
         WHEN 6 - f >= 4 AND 6 - m >= 4 THEN 'At Risk'
         WHEN 6 - r >= 4 THEN 'Need Activation'
         WHEN 6 - f >= 4 OR 6 - m >= 4 THEN 'Cant Lose Them'
         WHEN 6 - r <= 2 THEN 'Lost'
         ELSE 'Others' END AS rfm_segment,
    CAST(NULL AS VARCHAR) AS risk_level
FROM rfm_tiles
