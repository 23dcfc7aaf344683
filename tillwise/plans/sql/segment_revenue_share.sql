SELECT rfm_segment, revenue,
    CASE WHEN SUM(revenue) OVER () <> 0 THEN CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) END AS share
FROM (SELECT rfm_segment, CAST(COALESCE(SUM(monetary_value), 0) AS DECIMAL(18,2)) AS revenue FROM customer_rfm GROUP BY 1)
