"""Tables behind the dashboard's cards, charts and customer views.

All inputs are already aggregated (months, segments, categories) or keyed by
customer, so these are small aggregations or keyed joins; the customer-level
ordering uses the distributed numbering, and the top-k report a bounded
``TakeOrderedAndProject``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import mean_money
from tillwise.operators import number_rows
from tillwise.params import RISK_CATEGORIES

MONEY = "decimal(18,2)"


def kpi_total_customers(customers: DataFrame) -> DataFrame:
    """Number of customers; staged customers and their dimension have one row per person."""
    return customers.agg(F.count("customer_unique_id").cast("long").alias("total_customers"))


def kpi_avg_risk_score(risk: DataFrame) -> DataFrame:
    """Mean risk score over scored customers; scores above 1 count as they are."""
    return risk.agg(F.avg("risk_score").cast("double").alias("avg_risk_score"))


def kpi_critical_customers(risk: DataFrame) -> DataFrame:
    return risk.agg(F.count_if(F.col("risk_category") == "CRITICAL").cast("long").alias("critical_customers"))


def kpi_total_revenue(monthly: DataFrame) -> DataFrame:
    return monthly.agg(F.sum("total_revenue").cast(MONEY).alias("total_revenue"))


def kpi_avg_order_value(monthly: DataFrame) -> DataFrame:
    """Unweighted mean of the monthly mean order values."""
    return monthly.agg(
        (F.sum("avg_order_value").cast("double") / F.count("avg_order_value")).alias("avg_order_value")
    )


def headline_figures(dim: DataFrame, risk: DataFrame, monthly: DataFrame) -> DataFrame:
    """The five dashboard cards in one row, from one aggregate per input."""
    customers = dim.agg(F.count("customer_sk").cast("long").alias("total_customers"))
    scores = risk.agg(
        F.avg("risk_score").cast("double").alias("avg_risk_score"),
        F.count_if(F.col("risk_category") == "CRITICAL").cast("long").alias("critical_customers"),
    )
    revenue = monthly.agg(
        F.sum("total_revenue").cast(MONEY).alias("total_revenue"),
        (F.sum("avg_order_value").cast("double") / F.count("avg_order_value")).alias("avg_order_value"),
    )
    one = F.lit(1).alias("_one")
    return (
        customers.select(one, "*")
        .join(scores.select(one, "*"), "_one")
        .join(revenue.select(one, "*"), "_one")
        .drop("_one")
    )


def segment_distribution(rfm: DataFrame) -> DataFrame:
    """Customers and their share per RFM segment."""
    counts = rfm.groupBy("rfm_segment").agg(F.count(F.lit(1)).alias("customers"))
    # At most eight segment rows reach this window.
    total = F.sum("customers").over(Window.partitionBy(F.lit(1)))
    return counts.select("rfm_segment", "customers", (F.col("customers") / total).cast("double").alias("share"))


def risk_histogram(risk: DataFrame) -> DataFrame:
    """Customers per 0.2-wide, left-closed risk-score bin; NULL scores form their own row."""
    exact = F.col("risk_score").cast("decimal(10,2)")
    binned = risk.select(F.floor(exact * 5).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("customers"))
    start = (F.col("bin").cast("decimal(6,0)") * F.lit(0.2).cast("decimal(2,1)")).cast("decimal(6,1)")
    return counts.select(
        "bin",
        start.alias("bin_start"),
        (start + F.lit(0.2).cast("decimal(2,1)")).cast("decimal(6,1)").alias("bin_end"),
        "customers",
    )


def risk_category_breakdown(risk: DataFrame) -> DataFrame:
    """Exactly one row per risk category in severity order, zero when empty."""
    spark = risk.sparkSession
    severity = spark.createDataFrame(
        [(c, i) for i, c in enumerate(RISK_CATEGORIES, start=1)], "risk_category string, severity int"
    )
    counts = risk.groupBy("risk_category").agg(F.count(F.lit(1)).alias("customers"))
    return (
        F.broadcast(severity)
        .join(counts, "risk_category", "left")
        .select("risk_category", "severity", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"))
        .orderBy("severity")
    )


def risk_detail(risk: DataFrame, dim: DataFrame) -> DataFrame:
    """Customer risk table, numbered by score descending (NULL last), ties by id."""
    joined = risk.join(dim.select("customer_sk", "customer_id"), "customer_sk").select(
        "customer_unique_id", "customer_id", "days_since_last_purchase", "risk_score", "risk_category"
    )
    order = [F.col("risk_score").desc_nulls_last(), F.col("customer_unique_id").asc()]
    numbered = number_rows(joined, order, "position")
    return numbered.select("position", *joined.columns)


def segment_performance(rfm: DataFrame, risk: DataFrame) -> DataFrame:
    """Per segment: customers, mean lifetime value and mean of customers' order values."""
    joined = rfm.select("customer_sk", "rfm_segment").join(
        risk.select("customer_sk", "lifetime_value", "average_order_value"), "customer_sk", "left"
    )
    grouped = joined.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("lifetime_value").alias("_ltv"),
        F.count("lifetime_value").alias("_nltv"),
        F.sum("average_order_value").alias("_aov"),
        F.count("average_order_value").alias("_naov"),
    )
    return grouped.select(
        "rfm_segment",
        "customers",
        mean_money(F.col("_ltv"), F.col("_nltv")).alias("avg_lifetime_value"),
        mean_money(F.col("_aov"), F.col("_naov")).alias("avg_order_value"),
    )


def segment_revenue_share(rfm: DataFrame) -> DataFrame:
    """Each segment's summed spend and its share of all RFM customers' spend."""
    grouped = rfm.groupBy("rfm_segment").agg(
        F.coalesce(F.sum("monetary_value"), F.lit(0)).cast(MONEY).alias("revenue")
    )
    # At most eight segment rows reach this window.
    total = F.sum("revenue").over(Window.partitionBy(F.lit(1)))
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return grouped.select("rfm_segment", "revenue", share.alias("share"))


def revenue_trend(monthly: DataFrame) -> DataFrame:
    return monthly.select("year_month", "total_revenue").orderBy("year_month")


def top_customers(risk: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest lifetime value, ties by id."""
    top = risk.orderBy(F.desc("lifetime_value"), F.asc("customer_unique_id")).limit(k)
    # At most k rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.desc("lifetime_value"), F.asc("customer_unique_id")))
    return top.select(rank.cast("int").alias("rank"), "customer_unique_id", "lifetime_value").orderBy("rank")


def current_month_revenue(monthly: DataFrame) -> DataFrame:
    """The latest month present and its revenue; no row when there is no month."""
    return monthly.orderBy(F.desc("year_month")).limit(1).select("year_month", "total_revenue")


def month_start(ym) -> F.Column:
    return F.to_date(F.concat(ym, F.lit("-01")))


def mom_growth(monthly: DataFrame) -> DataFrame:
    """Growth in percent against the previous *calendar* month; a gap month gives NULL."""
    cur = monthly.select(
        "year_month",
        "total_revenue",
        F.date_format(F.add_months(month_start(F.col("year_month")), -1), "yyyy-MM").alias("_prev_month"),
    )
    prev = monthly.select(F.col("year_month").alias("_prev_month"), F.col("total_revenue").alias("prev_revenue"))
    joined = cur.join(prev, "_prev_month", "left")
    growth = F.when(
        F.col("prev_revenue") != 0,
        (F.col("total_revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double") * 100.0,
    )
    return joined.select("year_month", "total_revenue", "prev_revenue", growth.alias("growth_pct")).orderBy(
        "year_month"
    )


def customer_slice(
    dim: DataFrame, rfm: DataFrame, risk: DataFrame, categories: Iterable[str] = RISK_CATEGORIES
) -> DataFrame:
    """Dimension, RFM and risk per customer, limited to the chosen risk categories."""
    chosen = risk.where(F.col("risk_category").isin(*list(categories))).select(
        "customer_sk", "risk_score", "risk_category"
    )
    joined = (
        dim.select("customer_sk", "customer_unique_id", "customer_city", "customer_state", "total_orders", "total_spent")
        .join(chosen, "customer_sk")
        .join(rfm.select("customer_sk", "rfm_score", "rfm_segment"), "customer_sk", "left")
    )
    return joined.select(
        "customer_sk", "customer_unique_id", "customer_city", "customer_state", "total_orders", "total_spent",
        "rfm_score", "rfm_segment", "risk_score", "risk_category",
    )
