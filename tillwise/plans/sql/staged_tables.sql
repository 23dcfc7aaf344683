-- Staged tables and the shared star schema as CTEs over the raw tables
-- (shop_orders, shop_customers, shop_order_items, shop_products,
-- category_translation), with as_of = 2024-01-01 00:00:00.
-- Each query statement in this folder is appended to this WITH list.
WITH
orders_parsed AS (
    SELECT order_id, customer_id, order_status,
        CASE WHEN regexp_full_match(trim(order_purchase_timestamp), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
             THEN try_cast(replace(trim(order_purchase_timestamp), 'T', ' ') AS TIMESTAMP) END AS order_purchase_timestamp,
        CASE WHEN regexp_full_match(trim(order_approved_at), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
             THEN try_cast(replace(trim(order_approved_at), 'T', ' ') AS TIMESTAMP) END AS order_approved_at,
        CASE WHEN regexp_full_match(trim(order_delivered_carrier_date), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
             THEN try_cast(replace(trim(order_delivered_carrier_date), 'T', ' ') AS TIMESTAMP) END AS order_delivered_carrier_date,
        CASE WHEN regexp_full_match(trim(order_delivered_customer_date), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
             THEN try_cast(replace(trim(order_delivered_customer_date), 'T', ' ') AS TIMESTAMP) END AS order_delivered_customer_date,
        CASE WHEN regexp_full_match(trim(order_estimated_delivery_date), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
             THEN try_cast(replace(trim(order_estimated_delivery_date), 'T', ' ') AS TIMESTAMP) END AS order_estimated_delivery_date,
        ingested_at, src_line
    FROM shop_orders
),
stg_orders AS (
    SELECT * FROM orders_parsed
    WHERE order_status IN ('delivered', 'shipped', 'approved')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY src_line) = 1
),
stg_customers AS (
    SELECT customer_unique_id, customer_id, customer_zip_code_prefix, customer_city, customer_state
    FROM shop_customers
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY src_line) = 1
),
items_typed AS (
    SELECT order_id, CAST(order_item_id AS INTEGER) AS order_item_id, product_id, seller_id,
        CASE WHEN regexp_full_match(trim(shipping_limit_date), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
             THEN try_cast(replace(trim(shipping_limit_date), 'T', ' ') AS TIMESTAMP) END AS shipping_limit_date,
        try_cast(CASE WHEN isnan(price) THEN NULL ELSE price END AS DECIMAL(18,2)) AS price,
        try_cast(CASE WHEN isnan(freight_value) THEN NULL ELSE freight_value END AS DECIMAL(18,2)) AS freight_value,
        src_line
    FROM shop_order_items
),
stg_order_items AS (
    SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
        CAST(price + freight_value AS DECIMAL(18,2)) AS item_total_value
    FROM items_typed
    WHERE price > 0 AND freight_value >= 0
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY src_line) = 1
),
products_coerced AS (
    SELECT product_id, product_category_name,
        CASE WHEN regexp_full_match(trim(product_name_lenght), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trim(product_name_lenght) AS DOUBLE) ELSE 0 END AS product_name_lenght,
        CASE WHEN regexp_full_match(trim(product_description_lenght), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trim(product_description_lenght) AS DOUBLE) ELSE 0 END AS product_description_lenght,
        CASE WHEN regexp_full_match(trim(product_photos_qty), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trim(product_photos_qty) AS DOUBLE) ELSE 0 END AS product_photos_qty,
        CASE WHEN regexp_full_match(trim(product_weight_g), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trim(product_weight_g) AS DOUBLE) ELSE 0 END AS product_weight_g,
        CASE WHEN regexp_full_match(trim(product_length_cm), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trim(product_length_cm) AS DOUBLE) ELSE 0 END AS product_length_cm,
        CASE WHEN regexp_full_match(trim(product_height_cm), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trim(product_height_cm) AS DOUBLE) ELSE 0 END AS product_height_cm,
        CASE WHEN regexp_full_match(trim(product_width_cm), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trim(product_width_cm) AS DOUBLE) ELSE 0 END AS product_width_cm,
        src_line
    FROM shop_products
    WHERE product_category_name IS NOT NULL
),
stg_products AS (
    SELECT product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty,
        product_weight_g, product_length_cm, product_height_cm, product_width_cm,
        product_length_cm * product_height_cm * product_width_cm AS product_volume_cm3
    FROM products_coerced
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY src_line) = 1
),
stg_category_translation AS (
    SELECT product_category_name, product_category_name_english
    FROM category_translation
    WHERE product_category_name IS NOT NULL AND product_category_name_english IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_category_name ORDER BY src_line) = 1
),
order_totals AS (
    SELECT order_id, SUM(price) AS total_price, SUM(freight_value) AS total_freight,
        SUM(item_total_value) AS total_order_value, COUNT(*) AS order_item_count
    FROM stg_order_items GROUP BY order_id
),
customer_orders AS (
    SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp, t.total_order_value
    FROM stg_customers c
    JOIN stg_orders o ON o.customer_id = c.customer_id
    LEFT JOIN order_totals t ON t.order_id = o.order_id
),
customer_agg AS (
    SELECT customer_unique_id, MIN(order_purchase_timestamp) AS first_ts, MAX(order_purchase_timestamp) AS last_ts,
        COUNT(order_id) AS n_orders, SUM(total_order_value) AS lines_spent
    FROM customer_orders GROUP BY customer_unique_id
),
dim_customers AS (
    SELECT CAST(row_number() OVER (ORDER BY c.customer_unique_id) AS BIGINT) AS customer_sk,
        c.customer_unique_id, c.customer_id, c.customer_city, c.customer_state, c.customer_zip_code_prefix,
        CAST(a.first_ts AS DATE) AS first_order_date, CAST(a.last_ts AS DATE) AS last_order_date,
        CAST(COALESCE(a.n_orders, 0) AS BIGINT) AS total_orders,
        CAST(COALESCE(a.lines_spent, 0) AS DECIMAL(18,2)) AS total_spent,
        CAST(CASE WHEN epoch_us(TIMESTAMP '2024-01-01 00:00:00') - epoch_us(a.last_ts) <= 90 * 86400000000 THEN 1 ELSE 0 END AS INTEGER) AS is_active
    FROM stg_customers c LEFT JOIN customer_agg a ON a.customer_unique_id = c.customer_unique_id
),
dim_products AS (
    SELECT CAST(row_number() OVER (ORDER BY p.product_id) AS BIGINT) AS product_sk,
        p.product_id, p.product_category_name, t.product_category_name_english,
        p.product_name_lenght, p.product_description_lenght, p.product_photos_qty, p.product_weight_g, p.product_volume_cm3
    FROM stg_products p LEFT JOIN stg_category_translation t ON t.product_category_name = p.product_category_name
),
dim_date AS (
    SELECT CAST(d AS DATE) AS date,
        CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_sk,
        CAST(year(d) AS INTEGER) AS year, CAST((month(d) - 1) // 3 + 1 AS INTEGER) AS quarter,
        CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
        CAST(dayofweek(d) AS INTEGER) AS day_of_week,
        CAST(strftime(d, '%W') AS INTEGER) AS week_of_year,
        CAST(CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
        0 AS is_holiday
    FROM (SELECT unnest(generate_series(CAST(MIN(order_purchase_timestamp) AS DATE), CAST(MAX(order_purchase_timestamp) AS DATE), INTERVAL 1 DAY)) AS d
          FROM stg_orders HAVING COUNT(*) > 0)
),
fct_sales AS (
    SELECT CAST(row_number() OVER (ORDER BY o.order_id) AS BIGINT) AS sales_id, o.order_id, k.customer_sk,
        CAST(year(o.order_purchase_timestamp) * 10000 + month(o.order_purchase_timestamp) * 100 + day(o.order_purchase_timestamp) AS INTEGER) AS order_date_sk,
        o.order_status,
        CAST(COALESCE(t.total_price, 0) AS DECIMAL(18,2)) AS total_price,
        CAST(COALESCE(t.total_freight, 0) AS DECIMAL(18,2)) AS total_freight,
        CAST(COALESCE(t.total_order_value, 0) AS DECIMAL(18,2)) AS total_order_value,
        CAST(COALESCE(t.order_item_count, 0) AS BIGINT) AS order_item_count,
        CAST(trunc((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000) AS INTEGER) AS days_to_delivery,
        CAST(CASE WHEN o.order_delivered_customer_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_delivered
    FROM stg_orders o
    JOIN (SELECT customer_id, MIN(customer_sk) AS customer_sk FROM dim_customers GROUP BY customer_id) k ON k.customer_id = o.customer_id
    LEFT JOIN order_totals t ON t.order_id = o.order_id
),
fct_order_items AS (
    SELECT CAST(row_number() OVER (ORDER BY i.order_id, i.order_item_id) AS BIGINT) AS order_item_id,
        i.order_id, i.order_item_id AS item_sequence, p.product_sk,
        i.price AS item_price, i.freight_value AS item_freight, i.item_total_value
    FROM stg_order_items i JOIN dim_products p ON p.product_id = i.product_id
),
monthly_revenue AS (
    SELECT printf('%04d-%02d', s.order_date_sk // 10000, (s.order_date_sk // 100) % 100) AS year_month,
        CAST(SUM(s.total_order_value) AS DECIMAL(18,2)) AS total_revenue,
        CAST(COUNT(DISTINCT s.order_id) AS BIGINT) AS total_orders,
        CAST(((2 * CAST(SUM(s.total_order_value) * 100 AS HUGEINT) + COUNT(*)) // (2 * COUNT(*))) / 100 AS DECIMAL(18,2)) AS avg_order_value
    FROM fct_sales s JOIN dim_date d ON d.date_sk = s.order_date_sk
    WHERE s.is_delivered = 1
    GROUP BY 1
),
customer_risk AS (
    SELECT customer_sk, customer_unique_id, last_order_date AS last_purchase_date,
        CAST(trunc((epoch_us(TIMESTAMP '2024-01-01 00:00:00') - epoch_us(CAST(last_order_date AS TIMESTAMP))) / 86400000000) AS INTEGER) AS days_since_last_purchase,
        total_orders AS purchase_frequency,
        CASE WHEN total_orders > 0 THEN CAST(((2 * CAST(total_spent * 100 AS HUGEINT) + total_orders) // (2 * total_orders)) / 100 AS DECIMAL(18,2)) END AS average_order_value,
        total_spent AS lifetime_value,
        round((epoch_us(TIMESTAMP '2024-01-01 00:00:00') - epoch_us(CAST(last_order_date AS TIMESTAMP))) / 86400000000 / 365 * 0.4
            + CASE WHEN total_orders < 3 THEN 0.3 ELSE 0 END
            + CASE WHEN total_spent < 100 THEN 0.2 ELSE 0 END
            + CASE WHEN is_active = 0 THEN 0.1 ELSE 0 END, 2) AS risk_score,
        is_active
    FROM dim_customers
),
customer_risk_scoring AS (
    SELECT customer_sk, customer_unique_id, last_purchase_date, days_since_last_purchase, purchase_frequency,
        average_order_value, lifetime_value, CAST(risk_score AS DOUBLE) AS risk_score,
        CASE WHEN days_since_last_purchase > 90 AND lifetime_value > 500 THEN 'CRITICAL'
             WHEN days_since_last_purchase > 90 THEN 'HIGH'
             WHEN days_since_last_purchase > 60 THEN 'MEDIUM'
             WHEN days_since_last_purchase > 30 THEN 'LOW'
             ELSE 'VERY_LOW' END AS risk_category,
        CASE WHEN days_since_last_purchase > 90 THEN 'Inactive > 90 days'
             WHEN purchase_frequency < 3 THEN 'Low purchase frequency'
             WHEN lifetime_value < 100 THEN 'Low lifetime value'
             ELSE 'Active customer' END AS risk_reason,
        CAST(CASE WHEN days_since_last_purchase > 90 AND lifetime_value > 500 THEN 1 ELSE 0 END AS INTEGER) AS alert_flag
    FROM customer_risk
),
rfm_base AS (
    SELECT d.customer_sk, d.customer_unique_id,
        CAST(trunc((epoch_us(TIMESTAMP '2024-01-01 00:00:00') - epoch_us(CAST(d.last_order_date AS TIMESTAMP))) / 86400000000) AS INTEGER) AS recency_days,
        d.total_orders AS frequency_count,
        CAST(a.lines_spent AS DECIMAL(18,2)) AS monetary_value
    FROM dim_customers d JOIN customer_agg a ON a.customer_unique_id = d.customer_unique_id
    WHERE d.last_order_date IS NOT NULL
),
rfm_tiles AS (
    SELECT *,
        ntile(5) OVER (ORDER BY recency_days, customer_unique_id) AS r,
        ntile(5) OVER (ORDER BY frequency_count DESC, customer_unique_id) AS f,
        ntile(5) OVER (ORDER BY monetary_value DESC NULLS LAST, customer_unique_id) AS m
    FROM rfm_base
),
customer_rfm AS (
    SELECT customer_sk, customer_unique_id, recency_days, frequency_count, monetary_value,
        r || '-' || f || '-' || m AS rfm_score,
        CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
             WHEN r >= 4 AND f >= 4 THEN 'Loyal'
             WHEN r >= 4 AND m >= 4 THEN 'Potential'
             WHEN f >= 4 AND m >= 4 THEN 'At Risk'
             WHEN r >= 4 THEN 'Need Activation'
             WHEN f >= 4 OR m >= 4 THEN 'Cant Lose Them'
             WHEN r <= 2 THEN 'Lost'
             ELSE 'Others' END AS rfm_segment,
        CAST(NULL AS VARCHAR) AS risk_level
    FROM rfm_tiles
)
