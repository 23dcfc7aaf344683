"""Further marketplace analyses over the warehouse: delivery performance,
category and seller revenue, cohort retention and sketch-based estimates for
very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import year_month
from tillwise.operators import checkpoint, number_rows

MONEY = "decimal(18,2)"


def delivery_performance_by_state(sales: DataFrame, dim: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, mean days to delivery and late deliveries.

    ``sales`` are the order facts keyed by ``customer_id`` (``sales_rows``); an
    account's state is that of the person the order fact credits.
    """
    delivered = sales.where(F.col("is_delivered") == 1).select("order_id", "customer_id", "days_to_delivery")
    states = dim.groupBy("customer_id").agg(F.min_by("customer_state", "customer_sk").alias("customer_state"))
    times = orders.select("order_id", "order_delivered_customer_date", "order_estimated_delivery_date")
    joined = delivered.join(states, "customer_id").join(times, "order_id")
    late = F.coalesce(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), F.lit(False))
    return joined.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg("days_to_delivery").cast("double").alias("avg_days_to_delivery"),
        F.count_if(late).cast("long").alias("late_orders"),
    )


def category_month_revenue(items: DataFrame, categories: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue and lines per English category and purchase month, for staged lines
    of known products whose order is staged."""
    months = orders.select("order_id", year_month(F.col("order_purchase_timestamp")).alias("year_month"))
    per_product_month = (
        items.join(months, "order_id")
        .groupBy("product_id", "year_month")
        .agg(F.sum("item_total_value").alias("_rev"), F.count(F.lit(1)).alias("_lines"))
    )
    joined = per_product_month.join(
        categories.select("product_id", F.col("product_category_name_english").alias("product_category")), "product_id"
    )
    return joined.groupBy("product_category", "year_month").agg(
        F.sum("_rev").cast(MONEY).alias("total_revenue"), F.sum("_lines").cast("long").alias("lines")
    )


def seller_revenue(items: DataFrame) -> DataFrame:
    """Per seller: lines, distinct orders and revenue, ranked by revenue (ties by seller).

    Lines are first combined per (seller, order) so the distinct order count is
    a plain count and a dominant seller is reduced map-side in both steps.
    """
    per_order = items.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("item_total_value").alias("_rev")
    )
    per_seller = per_order.groupBy("seller_id").agg(
        F.sum("_lines").cast("long").alias("lines"),
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("_rev").cast(MONEY).alias("total_revenue"),
    )
    ranked = number_rows(per_seller, [F.col("total_revenue").desc(), F.col("seller_id").asc()], "revenue_rank")
    return ranked.select("seller_id", "lines", "orders", "total_revenue", "revenue_rank")


def seller_month_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller and purchase month: revenue, lines and orders of staged lines of staged orders.

    Lines are combined per (seller, order) first, so the order count is a plain
    count and a dominant seller is reduced map-side before the month grouping.
    """
    months = orders.select("order_id", year_month(F.col("order_purchase_timestamp")).alias("year_month"))
    per_order = items.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("item_total_value").alias("_rev")
    )
    return (
        per_order.join(months, "order_id")
        .groupBy("seller_id", "year_month")
        .agg(
            F.sum("_rev").cast(MONEY).alias("total_revenue"),
            F.sum("_lines").cast("long").alias("lines"),
            F.count(F.lit(1)).cast("long").alias("orders"),
        )
    )


def customer_cohort_retention(dim: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort ordering again k months later."""
    buyers = dim.where(F.col("first_order_date").isNotNull()).select(
        "customer_id", "customer_unique_id", F.trunc("first_order_date", "month").alias("_cohort")
    )
    active = orders.select("customer_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("_month")).distinct()
    per_person_month = buyers.join(active, "customer_id").select(
        "customer_unique_id",
        "_cohort",
        F.months_between("_month", "_cohort").cast("int").alias("month_offset"),
    ).distinct()
    counts = per_person_month.groupBy("_cohort", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = buyers.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "_cohort").select(
        F.date_format("_cohort", "yyyy-MM").alias("cohort_month"),
        "month_offset",
        F.col("active_customers").cast("long"),
        F.col("cohort_size").cast("long"),
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def seller_dispatch_punctuality(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: lines handed to the carrier, and how many of them after their ship-by time.

    Lines without a ship-by time, or whose order has no carrier time, don't count.
    """
    handed = orders.select("order_id", "order_delivered_carrier_date").where("order_delivered_carrier_date is not null")
    lines = items.select("order_id", "seller_id", "shipping_limit_date").where("shipping_limit_date is not null").join(handed, "order_id")
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    per_seller = lines.groupBy("seller_id").agg(F.count("*").alias("dispatched_lines"), F.count_if(late).alias("late_lines"))
    return per_seller.withColumn("late_share", F.col("late_lines") / F.col("dispatched_lines"))


def category_affinity(items: DataFrame, categories: DataFrame, orders: DataFrame) -> DataFrame:
    """How often two categories are bought in one order, with confidence and lift, in both directions.

    Orders are first counted by the set of categories they hold. There are few
    such sets, however many orders there are, and all counts follow from them.
    Untranslated products share the category NULL.
    """
    named = items.select("order_id", "product_id").join(
        categories.select("product_id", F.struct(F.col("product_category_name_english").alias("name")).alias("category")), "product_id"
    )
    held = named.join(orders.select("order_id"), "order_id", "left_semi").groupBy("order_id").agg(F.array_sort(F.collect_set("category")).alias("basket"))
    baskets = checkpoint(held.groupBy("basket").agg(F.count("*").alias("orders")))
    single = baskets.select(F.explode("basket").alias("category"), "orders").groupBy("category").agg(F.sum("orders").alias("orders_with"))
    pairs = baskets.where("size(basket) > 1").select("basket", "orders", F.explode("basket").alias("category"))
    pairs = pairs.select("category", F.explode("basket").alias("other"), "orders").where(~F.col("category").eqNullSafe(F.col("other")))
    pairs = pairs.groupBy("category", "other").agg(F.sum("orders").alias("orders_together"))
    of_other = single.select(F.col("category").alias("other"), F.col("orders_with").alias("orders_with_other"))
    all_orders = baskets.agg(F.sum("orders").alias("all_orders"))
    counted = pairs.join(single, "category").join(of_other, "other").crossJoin(F.broadcast(all_orders))  # all_orders is one row
    return counted.select(
        F.col("category.name").alias("category"),
        F.col("other.name").alias("other_category"),
        "orders_together",
        (F.col("orders_together") / F.col("orders_with")).alias("confidence"),
        (F.col("orders_together").cast("double") * F.col("all_orders") / (F.col("orders_with").cast("double") * F.col("orders_with_other"))).alias("lift"),
    )


def approx_distinct_buyers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyer accounts per purchase month."""
    return orders.groupBy(year_month(F.col("order_purchase_timestamp")).alias("year_month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("buyers_estimate")
    )


def approx_spend_percentiles(dim: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quantile-sketch estimates of the 25th, 50th and 75th percentile of customer spend."""
    buyers = dim.where(F.col("total_orders") > 0)
    est = buyers.agg(F.percentile_approx("total_spent", [0.25, 0.5, 0.75], accuracy).alias("_v"))
    return est.select(
        F.inline(
            F.arrays_zip(F.array(F.lit(25), F.lit(50), F.lit(75)).alias("percentile"), F.col("_v").alias("value"))
        )
    ).select(F.col("percentile").cast("int"), F.col("value").cast(MONEY))


def approx_top_products(items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most lines among staged lines of known products.

    Counts are exact per product (partial aggregation keeps a dominant product
    to one row per input partition), so every product above any share of
    lines that fits in the top ``k`` is caught and its count is exact.
    """
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    named = counts.join(products.select("product_id"), "product_id")
    return named.orderBy(F.desc("approx_lines"), F.asc("product_id")).limit(k).select(
        "product_id", F.col("approx_lines").cast("long")
    )
