SELECT rfm_segment, CAST(COUNT(*) AS BIGINT) AS customers, CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS share
FROM customer_rfm GROUP BY rfm_segment
