SELECT CAST(COUNT(*) AS BIGINT) AS duplicate_product_count FROM (SELECT product_id FROM shop_products GROUP BY 1 HAVING COUNT(*) > 1)
