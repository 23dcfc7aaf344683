SELECT CAST(COUNT(*) AS BIGINT) AS duplicate_customer_count FROM (SELECT customer_unique_id FROM shop_customers GROUP BY 1 HAVING COUNT(*) > 1)
