"""Customer analytics: RFM quintiles and segments, churn-risk scoring, and the
account-to-person links behind them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import mean_money
from tillwise.functions.times import MICROS_PER_DAY, as_of_literal, days_between, micros_between
from tillwise.operators import checkpoint, run_concurrently, tile_by_cuts
from tillwise.params import RunParams

MONEY = "decimal(18,2)"
RFM_COLUMNS = (
    "customer_sk", "customer_unique_id", "recency_days", "frequency_count", "monetary_value",
    "rfm_score", "rfm_segment", "risk_level",
)


def midnight(d: Column) -> Column:
    return d.cast("timestamp_ntz")


def flag(cond: Column) -> Column:
    """1.0 when ``cond`` holds, else 0.0 (NULL counts as false)."""
    return F.when(cond, 1.0).otherwise(0.0)


def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    """Segment of a quintile triple; the first matching rule wins."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 4) & (f >= 4), "Loyal")
        .when((r >= 4) & (m >= 4), "Potential")
        .when((f >= 4) & (m >= 4), "At Risk")
        .when(r >= 4, "Need Activation")
        .when((f >= 4) | (m >= 4), "Cant Lose Them")
        .when(r <= 2, "Lost")
        .otherwise("Others")
    )


def rfm_base(activity: DataFrame, params: RunParams) -> DataFrame:
    """Recency, frequency and monetary figures of every person with a dated order.

    ``activity`` holds one row per person with ``customer_sk``,
    ``last_order_date``, ``total_orders`` and ``lines_spent`` (NULL without lines).
    """
    return activity.where(F.col("last_order_date").isNotNull()).select(
        "customer_sk",
        "customer_unique_id",
        days_between(midnight(F.col("last_order_date")), as_of_literal(params.as_of)).alias("recency_days"),
        F.col("total_orders").cast("long").alias("frequency_count"),
        F.col("lines_spent").cast(MONEY).alias("monetary_value"),
    )


def rfm_quintiles(base: DataFrame, tiles: int = 5) -> DataFrame:
    """Add R, F and M tiles: 1 = most recent, most frequent, highest spend; ties by id."""
    base = checkpoint(base)
    spend = F.col("monetary_value")
    keys = {
        "_r": F.struct("recency_days", "customer_unique_id"),
        "_f": F.struct((-F.col("frequency_count")).alias("fewer"), "customer_unique_id"),
        "_m": F.struct(spend.isNull().alias("unspent"), (-spend).alias("less"), "customer_unique_id"),
    }
    found = run_concurrently([lambda key=key: tile_by_cuts(base, key, tiles) for key in keys.values()])
    return base.withColumns(dict(zip(keys, found)))


def score_rfm(tiled: DataFrame, five_is_best: bool = False, tiles: int = 5) -> DataFrame:
    """Build ``rfm_score`` and ``rfm_segment`` from the tiles.

    With ``five_is_best`` each tile t becomes ``tiles + 1 - t`` first, so the
    best customers score 5-5-5 and are Champions.
    """
    r, f, m = F.col("_r"), F.col("_f"), F.col("_m")
    if five_is_best:
        r, f, m = (F.lit(tiles + 1) - r), (F.lit(tiles + 1) - f), (F.lit(tiles + 1) - m)
    return tiled.select(
        "customer_sk",
        "customer_unique_id",
        "recency_days",
        "frequency_count",
        "monetary_value",
        F.concat_ws("-", r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm_score"),
        rfm_segment(r, f, m).alias("rfm_segment"),
        F.lit(None).cast("string").alias("risk_level"),
    )


def customer_rfm(activity: DataFrame, params: RunParams, five_is_best: bool = False) -> DataFrame:
    """RFM table: quintiles, ``R-F-M`` score and segment per person with a dated order."""
    tiled = rfm_quintiles(rfm_base(activity, params), params.quintiles)
    return score_rfm(tiled, five_is_best, params.quintiles)


def risk_category(idle_days: Column, spent: Column) -> Column:
    """Churn-risk category from the days since the last purchase and the spend."""
    return (
        F.when((idle_days > 90) & (spent > 500), "CRITICAL")
        .when(idle_days > 90, "HIGH")
        .when(idle_days > 60, "MEDIUM")
        .when(idle_days > 30, "LOW")
        .otherwise("VERY_LOW")
    )


def risk_scoring(dim: DataFrame, params: RunParams) -> DataFrame:
    """Churn-risk score, category, reason and alert for every customer.

    ``e`` is fractional days from midnight of the last order date to
    ``as_of``, ``d`` its truncation, ``n`` the order count and ``v`` the spend.
    """
    as_of = as_of_literal(params.as_of)
    e = micros_between(midnight(F.col("last_order_date")), as_of) / F.lit(float(MICROS_PER_DAY))
    d = F.col("days_since_last_purchase")
    n = F.col("total_orders")
    v = F.col("total_spent")
    scored = dim.select(
        "customer_sk",
        "customer_unique_id",
        F.col("last_order_date").alias("last_purchase_date"),
        e.alias("_e"),
        days_between(midnight(F.col("last_order_date")), as_of).alias("days_since_last_purchase"),
        "total_orders",
        "total_spent",
        "is_active",
    )
    score = F.round(
        F.col("_e") / 365.0 * 0.4 + flag(n < 3) * 0.3 + flag(v < 100) * 0.2 + flag(F.col("is_active") == 0) * 0.1, 2
    )
    if params.cap_score:
        score = F.when(score > 1.0, F.lit(1.0)).otherwise(score)  # NULL stays NULL
    category = risk_category(d, v)
    reason = (
        F.when(d > 90, "Inactive > 90 days")
        .when(n < 3, "Low purchase frequency")
        .when(v < 100, "Low lifetime value")
        .otherwise("Active customer")
    )
    return scored.select(
        "customer_sk",
        "customer_unique_id",
        "last_purchase_date",
        "days_since_last_purchase",
        F.col("total_orders").alias("purchase_frequency"),
        mean_money(v, n).alias("average_order_value"),
        F.col("total_spent").alias("lifetime_value"),
        score.alias("risk_score"),
        category.alias("risk_category"),
        reason.alias("risk_reason"),
        F.when(category == "CRITICAL", 1).otherwise(0).alias("alert_flag"),
    )


def account_owner(raw_customers: DataFrame) -> DataFrame:
    """Every buyer account with the person on its lowest-source-position line."""
    first = raw_customers.groupBy("customer_id").agg(
        F.min(F.struct("src_line", "customer_unique_id")).alias("_first")
    )
    return first.select("customer_id", F.col("_first.customer_unique_id").alias("customer_unique_id"))


def customer_account_map(raw_customers: DataFrame, staged_customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each account, its person, the account staging keeps for that person, and
    the staged orders that are lost because the account is not the kept one."""
    owners = account_owner(raw_customers)
    kept = staged_customers.select("customer_unique_id", F.col("customer_id").alias("kept_customer_id"))
    per_account = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("staged_orders"))
    out = owners.join(kept, "customer_unique_id", "left").join(per_account, "customer_id", "left")
    staged_orders = F.coalesce(F.col("staged_orders"), F.lit(0)).cast("long")
    is_kept = F.when(F.col("customer_id") == F.col("kept_customer_id"), 1).otherwise(0)
    return out.select(
        "customer_id",
        "customer_unique_id",
        "kept_customer_id",
        is_kept.alias("is_kept"),
        staged_orders.alias("staged_orders"),
        F.when(is_kept == 0, staged_orders).otherwise(F.lit(0).cast("long")).alias("lost_orders"),
    )


def linked_activity(
    raw_customers: DataFrame, orders: DataFrame, items: DataFrame, dim: DataFrame
) -> DataFrame:
    """Per person, activity over the orders of *all* their accounts.

    An account listed for two persons belongs to the person of its lowest
    source line. ``customer_sk`` comes from the customer dimension.
    """
    from tillwise.plans.warehouse import account_activity

    per_account = account_activity(orders, items).join(account_owner(raw_customers), "customer_id")
    per_person = per_account.groupBy("customer_unique_id").agg(
        F.max("last_ts").alias("last_ts"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("lines_spent").cast(MONEY).alias("lines_spent"),
    )
    return per_person.join(dim.select("customer_unique_id", "customer_sk"), "customer_unique_id").select(
        "customer_sk",
        "customer_unique_id",
        F.to_date("last_ts").alias("last_order_date"),
        "total_orders",
        "lines_spent",
    )
