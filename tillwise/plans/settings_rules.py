"""Configured scoring rules: threshold flags, named RFM patterns,
recency/frequency/spend tiers and a weighted risk alert, with the thresholds,
patterns, cut points and weights stated below.

These sit beside the RFM table and the rule-based risk score; they never
change them. Cut points that depend on the data (median, quartiles) are exact
and computed distributively, then used as literals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.times import as_of_literal, days_between
from tillwise.operators import exact_percentiles
from tillwise.params import RunParams

# Named RFM patterns (quintiles scored so that 5 is best).
PATTERNS = {
    "5-5-5": "champions",
    "4-5-4": "loyal",
    "3-4-3": "potential",
    "2-2-2": "at_risk",
    "1-1-1": "lost",
}

# Tier values on 0..1, worst = 1, and the weights of the weighted risk score.
RECENCY_TIER_VALUE = {"low": 0.0, "medium": 1 / 3, "elevated": 2 / 3, "high": 1.0, "none": 1.0}
FREQUENCY_TIER_VALUE = {"high": 0.0, "medium": 0.5, "low": 1.0, "none": 1.0}
SPEND_TIER_VALUE = {"top": 0.0, "upper_mid": 1 / 3, "lower_mid": 2 / 3, "bottom": 1.0, "none": 1.0}
WEIGHTS = {"recency": 0.5, "frequency": 0.3, "spend": 0.2}
ALERT_ABOVE = 0.7

RECENT_DAYS = 90
FREQUENT_ORDERS = 2


def _percentile_values(df: DataFrame, value: str, key: str, fractions: list[float]) -> dict[float, float | None]:
    """Exact cut points as driver-side scalars (one small row per fraction)."""
    rows = exact_percentiles(df, value, key, fractions).collect()
    found = {float(r["fraction"]): r["value"] for r in rows}
    return {f: found.get(float(f)) for f in fractions}


def rfm_threshold_flags(rfm: DataFrame) -> DataFrame:
    """Recent within 90 days, frequent from 2 orders, high value at or above the median spend."""
    median = _percentile_values(rfm, "monetary_value", "customer_unique_id", [0.5])[0.5]
    median_col = F.lit(median).cast("double")
    high = F.when(F.col("monetary_value").cast("double") >= median_col, 1).otherwise(0)
    return rfm.select(
        "customer_unique_id",
        F.when(F.col("recency_days") <= RECENT_DAYS, 1).otherwise(0).alias("is_recent"),
        F.when(F.col("frequency_count") >= FREQUENT_ORDERS, 1).otherwise(0).alias("is_frequent"),
        high.alias("is_high_value"),
        median_col.alias("median_value"),
    )


def rfm_pattern_segments(rfm: DataFrame, tiles: int = 5) -> DataFrame:
    """Rescore ``R-F-M`` so that 5 is best and name the five configured patterns."""
    parts = F.split(F.col("rfm_score"), "-")
    flipped = [(F.lit(tiles + 1) - parts.getItem(i).cast("int")).cast("string") for i in range(3)]
    best = F.concat_ws("-", *flipped)
    pattern = None
    for score, name in PATTERNS.items():
        pattern = F.when(best == score, name) if pattern is None else pattern.when(best == score, name)
    return rfm.select("customer_unique_id", best.alias("best_score"), pattern.alias("pattern_segment"))


def customer_tiers(dim: DataFrame, as_of: dt.datetime = RunParams().as_of) -> DataFrame:
    """Recency tiers cut at 30/60/90 days, frequency at 1, 2-4 and 5+ orders,
    spend at the 25th, 50th and 75th percentiles of customers with orders."""
    buyers = dim.where(F.col("total_orders") > 0)
    cuts = _percentile_values(buyers, "total_spent", "customer_unique_id", [0.25, 0.5, 0.75])
    p25, p50, p75 = (F.lit(cuts[f]).cast("double") for f in (0.25, 0.5, 0.75))
    d = days_between(F.col("last_order_date").cast("timestamp_ntz"), as_of_literal(as_of))
    n = F.col("total_orders")
    v = F.col("total_spent").cast("double")
    recency = (
        F.when(F.col("last_order_date").isNull(), "none")
        .when(d <= 30, "low")
        .when(d <= 60, "medium")
        .when(d <= 90, "elevated")
        .otherwise("high")
    )
    frequency = F.when(n == 0, "none").when(n == 1, "low").when(n <= 4, "medium").otherwise("high")
    spend = (
        F.when(n == 0, "none")
        .when(v >= p75, "top")
        .when(v >= p50, "upper_mid")
        .when(v >= p25, "lower_mid")
        .otherwise("bottom")
    )
    return dim.select(
        "customer_unique_id",
        recency.alias("recency_tier"),
        frequency.alias("frequency_tier"),
        spend.alias("spend_tier"),
    )


def _tier_value(column: str, values: dict[str, float]):
    expr = None
    for tier, value in values.items():
        cond = F.col(column) == tier
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def weighted_risk_alerts(tiers: DataFrame) -> DataFrame:
    """Weighted score 0.5 recency + 0.3 frequency + 0.2 spend; alert above 0.7."""
    score = (
        _tier_value("recency_tier", RECENCY_TIER_VALUE) * WEIGHTS["recency"]
        + _tier_value("frequency_tier", FREQUENCY_TIER_VALUE) * WEIGHTS["frequency"]
        + _tier_value("spend_tier", SPEND_TIER_VALUE) * WEIGHTS["spend"]
    )
    return tiers.select(
        "customer_unique_id",
        score.cast("double").alias("weighted_score"),
        F.when(score > ALERT_ABOVE, 1).otherwise(0).alias("alert_flag"),
    )
