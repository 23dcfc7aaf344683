SELECT p.product_category_name_english AS product_category,
    CAST(SUM(i.item_total_value) AS DECIMAL(18,2)) AS total_revenue,
    CAST(COUNT(*) AS BIGINT) AS total_items_sold,
    CAST(((2 * CAST(SUM(i.item_price) * 100 AS HUGEINT) + COUNT(*)) // (2 * COUNT(*))) / 100 AS DECIMAL(18,2)) AS avg_item_price
FROM fct_order_items i JOIN dim_products p ON p.product_sk = i.product_sk
GROUP BY 1
ORDER BY total_revenue DESC, product_category NULLS FIRST
