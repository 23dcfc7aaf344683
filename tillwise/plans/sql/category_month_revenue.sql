SELECT p.product_category_name_english AS product_category, strftime(o.order_purchase_timestamp, '%Y-%m') AS year_month,
    CAST(SUM(i.item_total_value) AS DECIMAL(18,2)) AS total_revenue, CAST(COUNT(*) AS BIGINT) AS lines
FROM fct_order_items i JOIN dim_products p ON p.product_sk = i.product_sk JOIN stg_orders o ON o.order_id = i.order_id
GROUP BY 1, 2
