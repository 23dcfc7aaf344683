SELECT CAST(COUNT(DISTINCT customer_sk) AS BIGINT) AS total_customers FROM dim_customers
