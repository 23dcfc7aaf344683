SELECT DISTINCT 'shop_orders' AS table_name, src_line,
    CASE WHEN order_status IN ('delivered', 'shipped', 'approved') THEN 'duplicate_key' ELSE 'invalid_status' END AS reason
FROM shop_orders WHERE src_line NOT IN (SELECT src_line FROM stg_orders)
UNION ALL SELECT DISTINCT 'shop_customers', src_line, 'duplicate_key'
FROM shop_customers WHERE src_line NOT IN (SELECT src_line FROM shop_customers QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY src_line) = 1)
UNION ALL SELECT DISTINCT 'shop_order_items', src_line,
    CASE WHEN price > 0 AND freight_value >= 0 THEN 'duplicate_key' ELSE 'invalid_amount' END
FROM items_typed WHERE src_line NOT IN (SELECT src_line FROM items_typed WHERE price > 0 AND freight_value >= 0 QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY src_line) = 1)
UNION ALL SELECT DISTINCT 'shop_products', src_line,
    CASE WHEN product_category_name IS NULL THEN 'missing_category' ELSE 'duplicate_key' END
FROM shop_products WHERE src_line NOT IN (SELECT src_line FROM products_coerced QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY src_line) = 1)
UNION ALL SELECT DISTINCT 'category_translation', src_line,
    CASE WHEN product_category_name IS NULL OR product_category_name_english IS NULL THEN 'missing_name' ELSE 'duplicate_key' END
FROM category_translation WHERE src_line NOT IN (SELECT src_line FROM category_translation WHERE product_category_name IS NOT NULL AND product_category_name_english IS NOT NULL QUALIFY row_number() OVER (PARTITION BY product_category_name ORDER BY src_line) = 1)
