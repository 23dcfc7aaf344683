SELECT f.rfm_segment, CAST(COUNT(*) AS BIGINT) AS customers,
    CASE WHEN COUNT(r.lifetime_value) > 0 THEN CAST(((2 * CAST(SUM(r.lifetime_value) * 100 AS HUGEINT) + COUNT(r.lifetime_value)) // (2 * COUNT(r.lifetime_value))) / 100 AS DECIMAL(18,2)) END AS avg_lifetime_value,
    CASE WHEN COUNT(r.average_order_value) > 0 THEN CAST(((2 * CAST(SUM(r.average_order_value) * 100 AS HUGEINT) + COUNT(r.average_order_value)) // (2 * COUNT(r.average_order_value))) / 100 AS DECIMAL(18,2)) END AS avg_order_value
FROM customer_rfm f LEFT JOIN customer_risk_scoring r ON r.customer_sk = f.customer_sk
GROUP BY f.rfm_segment
