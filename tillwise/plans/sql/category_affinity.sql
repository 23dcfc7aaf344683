SELECT a.category, b.category AS other_category, COUNT(*) AS orders_together,
    CAST(COUNT(*) AS DOUBLE) / ANY_VALUE(a.orders_with) AS confidence,
    CAST(COUNT(*) AS DOUBLE) * ANY_VALUE(n.orders) / (CAST(ANY_VALUE(a.orders_with) AS DOUBLE) * ANY_VALUE(b.orders_with)) AS lift
FROM (SELECT *, COUNT(*) OVER (PARTITION BY category) AS orders_with FROM (
        SELECT DISTINCT i.order_id, p.product_category_name_english AS category
        FROM stg_order_items i JOIN dim_products p USING (product_id) JOIN stg_orders USING (order_id))) a
JOIN (SELECT *, COUNT(*) OVER (PARTITION BY category) AS orders_with FROM (
        SELECT DISTINCT i.order_id, p.product_category_name_english AS category
        FROM stg_order_items i JOIN dim_products p USING (product_id) JOIN stg_orders USING (order_id))) b
    ON a.order_id = b.order_id AND a.category IS DISTINCT FROM b.category
CROSS JOIN (SELECT COUNT(DISTINCT i.order_id) AS orders FROM stg_order_items i JOIN dim_products USING (product_id) JOIN stg_orders USING (order_id)) n
GROUP BY a.category, b.category
