"""Column layout of the sixteen warehouse tables, as Spark DDL."""

from __future__ import annotations

from pyspark.sql import types as T

TABLE_DDL = {
    "stg_orders": (
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, "
        "ingested_at timestamp_ntz, src_line bigint"
    ),
    "stg_customers": (
        "customer_unique_id string, customer_id string, customer_zip_code_prefix string, customer_city string, "
        "customer_state string"
    ),
    "stg_order_items": (
        "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date timestamp_ntz, "
        "price decimal(18,2), freight_value decimal(18,2), item_total_value decimal(18,2)"
    ),
    "stg_products": (
        "product_id string, product_category_name string, product_name_lenght double, "
        "product_description_lenght double, product_photos_qty double, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double, product_volume_cm3 double"
    ),
    "stg_category_translation": "product_category_name string, product_category_name_english string",
    "dim_customers": (
        "customer_sk bigint, customer_unique_id string, customer_id string, customer_city string, "
        "customer_state string, customer_zip_code_prefix string, first_order_date date, last_order_date date, "
        "total_orders bigint, total_spent decimal(18,2), is_active int"
    ),
    "dim_products": (
        "product_sk bigint, product_id string, product_category_name string, product_category_name_english string, "
        "product_name_lenght double, product_description_lenght double, product_photos_qty double, "
        "product_weight_g double, product_volume_cm3 double"
    ),
    "dim_date": (
        "date date, date_sk int, year int, quarter int, month int, day int, day_of_week int, week_of_year int, "
        "is_weekend int, is_holiday int"
    ),
    "fct_sales": (
        "sales_id bigint, order_id string, customer_sk bigint, order_date_sk int, order_status string, "
        "total_price decimal(18,2), total_freight decimal(18,2), total_order_value decimal(18,2), "
        "order_item_count bigint, days_to_delivery int, is_delivered int"
    ),
    "fct_order_items": (
        "order_item_id bigint, order_id string, item_sequence int, product_sk bigint, item_price decimal(18,2), "
        "item_freight decimal(18,2), item_total_value decimal(18,2)"
    ),
    "mart_monthly_sales": (
        "year_month string, total_revenue decimal(18,2), total_orders bigint, avg_order_value decimal(18,2)"
    ),
    "mart_product_sales": (
        "product_category string, total_revenue decimal(18,2), total_items_sold bigint, avg_item_price decimal(18,2)"
    ),
    "analytics_customer_rfm": (
        "customer_sk bigint, customer_unique_id string, recency_days int, frequency_count bigint, "
        "monetary_value decimal(18,2), rfm_score string, rfm_segment string, risk_level string"
    ),
    "analytics_customer_risk_scoring": (
        "customer_sk bigint, customer_unique_id string, last_purchase_date date, days_since_last_purchase int, "
        "purchase_frequency bigint, average_order_value decimal(18,2), lifetime_value decimal(18,2), "
        "risk_score double, risk_category string, risk_reason string, alert_flag int"
    ),
    "analytics_monthly_revenue": (
        "year_month string, total_revenue decimal(18,2), total_orders bigint, avg_order_value decimal(18,2)"
    ),
    "analytics_product_performance": (
        "product_sk bigint, product_id string, category_english string, total_units_sold bigint, "
        "total_revenue decimal(18,2), avg_price decimal(18,2), avg_rating double, total_reviews int"
    ),
}


def table_schema(name: str) -> T.StructType:
    """Schema of table ``name`` (needs an active session to parse the DDL)."""
    return T.StructType.fromDDL(TABLE_DDL[name])
