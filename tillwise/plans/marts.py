"""Revenue marts over the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import mean_money, year_month_of_key

MONEY = "decimal(18,2)"


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Delivered orders per purchase month: revenue, order count and mean order value.

    Months without a delivered order have no row. Presented ascending by month.
    """
    delivered = sales.where((F.col("is_delivered") == 1) & F.col("order_date_sk").isNotNull())
    monthly = delivered.groupBy(year_month_of_key(F.col("order_date_sk")).alias("year_month")).agg(
        F.sum("total_order_value").cast(MONEY).alias("total_revenue"),
        F.count("order_id").alias("total_orders"),  # order_id is the fact's key, so this is distinct
    )
    return monthly.select(
        "year_month",
        "total_revenue",
        "total_orders",
        mean_money(F.col("total_revenue"), F.col("total_orders")).alias("avg_order_value"),
    ).orderBy("year_month")


def product_sales(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Per English category: revenue with freight, lines sold and mean price without it.

    Counts every staged line of a known product (the line fact's rows).
    Untranslated products share one NULL category. Lines are first summed per
    product, so a best-selling product is combined map-side and the join to
    the product table sees one row per product, never a skewed key.
    """
    per_product = per_product_sales(items)
    joined = per_product.join(categories.select("product_id", "product_category_name_english"), "product_id")
    grouped = joined.groupBy(F.col("product_category_name_english").alias("product_category")).agg(
        F.sum("_revenue").cast(MONEY).alias("total_revenue"),
        F.sum("_lines").alias("total_items_sold"),
        F.sum("_price_sum").alias("_price_sum"),
    )
    return grouped.select(
        "product_category",
        "total_revenue",
        "total_items_sold",
        mean_money(F.col("_price_sum"), F.col("total_items_sold")).alias("avg_item_price"),
    ).orderBy(F.desc("total_revenue"), F.asc_nulls_first("product_category"))


def per_product_sales(items: DataFrame) -> DataFrame:
    """Per product id of staged lines: line count, revenue and summed price."""
    return items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("item_total_value").alias("_revenue"),
        F.sum("price").alias("_price_sum"),
    )


def product_performance(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per sold product: lines sold, revenue and mean price; unsold products have no row."""
    per_product = per_product_sales(items)
    joined = per_product.join(
        products.select("product_sk", "product_id", F.col("product_category_name_english").alias("category_english")),
        "product_id",
    )
    return joined.select(
        "product_sk",
        "product_id",
        "category_english",
        F.col("_lines").alias("total_units_sold"),
        F.col("_revenue").cast(MONEY).alias("total_revenue"),
        mean_money(F.col("_price_sum"), F.col("_lines")).alias("avg_price"),
        F.lit(None).cast("double").alias("avg_rating"),
        F.lit(0).alias("total_reviews"),
    )
