SELECT i.product_sk, p.product_id, p.product_category_name_english AS category_english,
    CAST(COUNT(*) AS BIGINT) AS total_units_sold,
    CAST(SUM(i.item_total_value) AS DECIMAL(18,2)) AS total_revenue,
    CAST(((2 * CAST(SUM(i.item_price) * 100 AS HUGEINT) + COUNT(*)) // (2 * COUNT(*))) / 100 AS DECIMAL(18,2)) AS avg_price,
    CAST(NULL AS DOUBLE) AS avg_rating, 0 AS total_reviews
FROM fct_order_items i JOIN dim_products p ON p.product_sk = i.product_sk
GROUP BY i.product_sk, p.product_id, p.product_category_name_english
