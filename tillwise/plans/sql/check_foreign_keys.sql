SELECT 'stg_order_items.order_id' AS fk, CAST(COUNT(*) AS BIGINT) AS orphans FROM stg_order_items c WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'stg_order_items.product_id', COUNT(*) FROM stg_order_items c WHERE c.product_id IS NOT NULL AND c.product_id NOT IN (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'fct_sales.customer_sk', COUNT(*) FROM fct_sales c WHERE c.customer_sk IS NOT NULL AND c.customer_sk NOT IN (SELECT customer_sk FROM dim_customers)
UNION ALL SELECT 'fct_sales.order_date_sk', COUNT(*) FROM fct_sales c WHERE c.order_date_sk IS NOT NULL AND c.order_date_sk NOT IN (SELECT date_sk FROM dim_date)
UNION ALL SELECT 'fct_order_items.order_id', COUNT(*) FROM fct_order_items c WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM fct_sales)
UNION ALL SELECT 'fct_order_items.product_sk', COUNT(*) FROM fct_order_items c WHERE c.product_sk IS NOT NULL AND c.product_sk NOT IN (SELECT product_sk FROM dim_products)
UNION ALL SELECT 'analytics_customer_rfm.customer_sk', COUNT(*) FROM customer_rfm c WHERE c.customer_sk IS NOT NULL AND c.customer_sk NOT IN (SELECT customer_sk FROM dim_customers)
UNION ALL SELECT 'analytics_customer_risk_scoring.customer_sk', COUNT(*) FROM customer_risk_scoring c WHERE c.customer_sk IS NOT NULL AND c.customer_sk NOT IN (SELECT customer_sk FROM dim_customers)
UNION ALL SELECT 'analytics_product_performance.product_sk', COUNT(*) FROM (SELECT DISTINCT product_sk FROM fct_order_items) c WHERE c.product_sk IS NOT NULL AND c.product_sk NOT IN (SELECT product_sk FROM dim_products)
