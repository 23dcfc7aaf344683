SELECT 'shop_orders' AS table_name, 'read' AS step, 1 AS step_no, CAST(COUNT(*) AS BIGINT) AS row_count FROM shop_orders
UNION ALL SELECT 'shop_orders', 'status_filter', 2, COUNT(*) FROM shop_orders WHERE order_status IN ('delivered', 'shipped', 'approved')
UNION ALL SELECT 'shop_orders', 'dedup', 3, COUNT(*) FROM stg_orders
UNION ALL SELECT 'shop_customers', 'read', 1, COUNT(*) FROM shop_customers
UNION ALL SELECT 'shop_customers', 'dedup', 2, COUNT(*) FROM stg_customers
UNION ALL SELECT 'shop_order_items', 'read', 1, COUNT(*) FROM shop_order_items
UNION ALL SELECT 'shop_order_items', 'amount_filter', 2, COUNT(*) FROM items_typed WHERE price > 0 AND freight_value >= 0
UNION ALL SELECT 'shop_order_items', 'dedup', 3, COUNT(*) FROM stg_order_items
UNION ALL SELECT 'shop_products', 'read', 1, COUNT(*) FROM shop_products
UNION ALL SELECT 'shop_products', 'drop_missing_category', 2, COUNT(*) FROM shop_products WHERE product_category_name IS NOT NULL
UNION ALL SELECT 'shop_products', 'dedup', 3, COUNT(*) FROM stg_products
UNION ALL SELECT 'category_translation', 'read', 1, COUNT(*) FROM category_translation
UNION ALL SELECT 'category_translation', 'drop_missing', 2, COUNT(*) FROM category_translation WHERE product_category_name IS NOT NULL AND product_category_name_english IS NOT NULL
UNION ALL SELECT 'category_translation', 'dedup', 3, COUNT(*) FROM stg_category_translation
