SELECT customer_unique_id, best_score,
    CASE best_score WHEN '5-5-5' THEN 'champions' WHEN '4-5-4' THEN 'loyal' WHEN '3-4-3' THEN 'potential'
        WHEN '2-2-2' THEN 'at_risk' WHEN '1-1-1' THEN 'lost' END AS pattern_segment
FROM (SELECT customer_unique_id,
        (6 - CAST(split_part(rfm_score, '-', 1) AS INTEGER)) || '-' || (6 - CAST(split_part(rfm_score, '-', 2) AS INTEGER)) || '-' || (6 - CAST(split_part(rfm_score, '-', 3) AS INTEGER)) AS best_score
      FROM customer_rfm)
