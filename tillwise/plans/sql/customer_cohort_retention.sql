, cohorts AS (
    SELECT customer_unique_id, customer_id, date_trunc('month', first_order_date) AS cohort FROM dim_customers WHERE first_order_date IS NOT NULL
),
activity AS (
    SELECT DISTINCT c.customer_unique_id, c.cohort,
        CAST(datediff('month', c.cohort, date_trunc('month', o.order_purchase_timestamp)) AS INTEGER) AS month_offset
    FROM cohorts c JOIN stg_orders o ON o.customer_id = c.customer_id
)
SELECT strftime(a.cohort, '%Y-%m') AS cohort_month, a.month_offset, CAST(COUNT(*) AS BIGINT) AS active_customers,
    CAST(s.n AS BIGINT) AS cohort_size, CAST(COUNT(*) AS DOUBLE) / s.n AS retention
FROM activity a JOIN (SELECT cohort, COUNT(*) AS n FROM cohorts GROUP BY 1) s ON s.cohort = a.cohort
GROUP BY a.cohort, a.month_offset, s.n
