, account_owner AS (
    SELECT customer_id, arg_min(customer_unique_id, src_line) AS customer_unique_id FROM shop_customers GROUP BY customer_id
),
account_orders AS (
    SELECT customer_id, COUNT(*) AS n FROM stg_orders GROUP BY customer_id
)
SELECT a.customer_id, a.customer_unique_id, c.customer_id AS kept_customer_id,
    CAST(CASE WHEN a.customer_id = c.customer_id THEN 1 ELSE 0 END AS INTEGER) AS is_kept,
    CAST(COALESCE(o.n, 0) AS BIGINT) AS staged_orders,
    CAST(CASE WHEN a.customer_id = c.customer_id THEN 0 ELSE COALESCE(o.n, 0) END AS BIGINT) AS lost_orders
FROM account_owner a
LEFT JOIN stg_customers c ON c.customer_unique_id = a.customer_unique_id
LEFT JOIN account_orders o ON o.customer_id = a.customer_id
