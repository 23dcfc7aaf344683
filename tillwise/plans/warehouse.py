"""Star schema: customer, product and date dimensions, order and line facts.

Orders are joined to their line totals once (``order_totals``), and every
customer-level figure is aggregated per account before it meets the customer
table, so no join fans out and no distinct count has to undo it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import date_key, day_of_week, micros_between, week_of_year
from tillwise.functions.times import MICROS_PER_DAY, as_of_literal, days_between
from tillwise.operators import number_rows
from tillwise.params import RunParams

MONEY = "decimal(18,2)"

DIM_CUSTOMER_COLUMNS = (
    "customer_sk", "customer_unique_id", "customer_id", "customer_city", "customer_state",
    "customer_zip_code_prefix", "first_order_date", "last_order_date", "total_orders", "total_spent", "is_active",
)


def order_totals(items: DataFrame) -> DataFrame:
    """Per order: summed price, freight and line total, and the line count."""
    return items.groupBy("order_id").agg(
        F.sum("price").cast(MONEY).alias("total_price"),
        F.sum("freight_value").cast(MONEY).alias("total_freight"),
        F.sum("item_total_value").cast(MONEY).alias("total_order_value"),
        F.count(F.lit(1)).alias("order_item_count"),
    )


def orders_with_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Staged orders with their line totals; item-less orders keep NULL totals."""
    return orders.join(order_totals(items), "order_id", "left")


def account_activity(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per buyer account: first and last purchase time, order count and spend.

    ``lines_spent`` is NULL for an account whose orders have no lines.
    """
    per_order = orders_with_totals(orders.select("order_id", "customer_id", "order_purchase_timestamp"), items)
    return per_order.groupBy("customer_id").agg(
        F.min("order_purchase_timestamp").alias("first_ts"),
        F.max("order_purchase_timestamp").alias("last_ts"),
        F.count("order_id").alias("total_orders"),
        F.sum("total_order_value").cast(MONEY).alias("lines_spent"),
    )


def customer_activity(
    customers: DataFrame, orders: DataFrame, items: DataFrame, params: RunParams, numbered: bool = True
) -> DataFrame:
    """Every staged person with the activity of their kept account and ``customer_sk``.

    Without ``numbered`` the key is the person's id, which identifies and orders
    customers alike and saves sorting them all when the key is not returned.

    Carries ``last_ts`` and ``lines_spent`` beyond the dimension's columns for
    the customer analytics built on it.
    """
    activity = account_activity(orders, items)
    joined = customers.join(activity, "customer_id", "left")
    since_last = micros_between(F.col("last_ts"), as_of_literal(params.as_of))
    dim = joined.select(
        "customer_unique_id",
        "customer_id",
        "customer_city",
        "customer_state",
        "customer_zip_code_prefix",
        F.to_date("first_ts").alias("first_order_date"),
        F.to_date("last_ts").alias("last_order_date"),
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(F.col("lines_spent"), F.lit(0).cast(MONEY)).cast(MONEY).alias("total_spent"),
        F.when(since_last <= F.lit(params.active_days * MICROS_PER_DAY), 1).otherwise(0).alias("is_active"),
        "last_ts",
        "lines_spent",
    )
    if not numbered:
        return dim.withColumn("customer_sk", F.col("customer_unique_id"))
    return number_rows(dim, [F.col("customer_unique_id").asc()], "customer_sk")


def dim_customers(activity: DataFrame) -> DataFrame:
    """Customer dimension from ``customer_activity``."""
    return activity.select(*DIM_CUSTOMER_COLUMNS)


def product_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Staged products with the English category (NULL when untranslated), not yet keyed."""
    return products.join(translation, "product_category_name", "left").select(
        "product_id",
        "product_category_name",
        "product_category_name_english",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_volume_cm3",
    )


def dim_products(categories: DataFrame) -> DataFrame:
    """Product dimension: ``product_categories`` numbered 1..n by ``product_id``."""
    numbered = number_rows(categories, [F.col("product_id").asc()], "product_sk")
    return numbered.select("product_sk", *categories.columns)


def date_span(orders: DataFrame) -> DataFrame:
    """Calendar days from the first to the last purchase date, both included."""
    bounds = orders.agg(
        F.to_date(F.min("order_purchase_timestamp")).alias("lo"),
        F.to_date(F.max("order_purchase_timestamp")).alias("hi"),
    ).where(F.col("lo").isNotNull())
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))


def dim_date(orders: DataFrame) -> DataFrame:
    """Gap-free daily calendar over all staged purchases with calendar parts."""
    d = F.col("date")
    dow = day_of_week(d)
    return date_span(orders).select(
        d,
        date_key(d).alias("date_sk"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        dow.alias("day_of_week"),
        week_of_year(d).alias("week_of_year"),
        F.when(dow.isin(0, 6), 1).otherwise(0).alias("is_weekend"),
        F.lit(0).alias("is_holiday"),
    )


def account_keys(dim: DataFrame) -> DataFrame:
    """``customer_id`` -> ``customer_sk`` of the person keeping that account.

    Should two people keep the same account, the lower key wins so each order
    still appears once in the order fact.
    """
    return dim.groupBy("customer_id").agg(F.min("customer_sk").alias("customer_sk"))


def order_facts(orders: DataFrame, items: DataFrame, *keys: str) -> DataFrame:
    """One row per order with totals, line count and delivery time, and the columns ``keys``."""
    zero = F.lit(0).cast(MONEY)
    sales = orders_with_totals(orders, items)
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    return sales.select(
        "order_id",
        *keys,
        date_key(F.to_date(purchase)).alias("order_date_sk"),
        "order_status",
        F.coalesce("total_price", zero).alias("total_price"),
        F.coalesce("total_freight", zero).alias("total_freight"),
        F.coalesce("total_order_value", zero).alias("total_order_value"),
        F.coalesce("order_item_count", F.lit(0)).cast("long").alias("order_item_count"),
        days_between(purchase, delivered).alias("days_to_delivery"),
        F.when(delivered.isNotNull(), 1).otherwise(0).alias("is_delivered"),
    )


def sales_rows(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Order facts without surrogate keys: staged orders of a kept account.
    ``customer_id`` stands in for the key."""
    kept = orders.join(customers.select("customer_id"), "customer_id", "left_semi")
    return order_facts(kept, items, "customer_id")


FCT_SALES_COLUMNS = (
    "sales_id", "order_id", "customer_sk", "order_date_sk", "order_status", "total_price", "total_freight",
    "total_order_value", "order_item_count", "days_to_delivery", "is_delivered",
)


def fct_sales(orders: DataFrame, items: DataFrame, dim: DataFrame) -> DataFrame:
    """Order fact: staged orders of a kept account with ``customer_sk``, numbered by order."""
    keyed = orders.join(account_keys(dim), "customer_id")
    return number_rows(order_facts(keyed, items, "customer_sk"), [F.col("order_id").asc()], "sales_id").select(*FCT_SALES_COLUMNS)


FCT_ORDER_ITEMS_COLUMNS = (
    "order_item_id", "order_id", "item_sequence", "product_sk", "item_price", "item_freight", "item_total_value",
)


def fct_order_items(items: DataFrame, dim: DataFrame) -> DataFrame:
    """Every staged line of a known product, whatever became of its order, with its
    product key, numbered by (order, line number)."""
    keyed = items.join(dim.select("product_id", "product_sk"), "product_id").select(
        "order_id",
        F.col("order_item_id").alias("item_sequence"),
        "product_sk",
        F.col("price").alias("item_price"),
        F.col("freight_value").alias("item_freight"),
        "item_total_value",
    )
    numbered = number_rows(keyed, [F.col("order_id").asc(), F.col("item_sequence").asc()], "order_item_id")
    return numbered.select(*FCT_ORDER_ITEMS_COLUMNS)
