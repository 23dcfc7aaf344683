"""How figures looked at earlier moments, worked out in one pass over the lines.

Each table starts from events (a line became known, an order was placed) and
carries state forward from them to the month starts that follow. No month is
computed anew from all lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import year_month
from tillwise.functions.times import as_of_literal, days_between
from tillwise.params import RunParams
from tillwise.plans import staging
from tillwise.plans.customers import midnight, risk_category
from tillwise.plans.warehouse import orders_with_totals

MONEY = "decimal(18,2)"


def next_month(moment: Column) -> Column:
    """The first month start after ``moment``."""
    return F.add_months(F.trunc(moment, "month"), 1)


def _versions(lines: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The line that stands for each key from each ``known_date`` on: whenever one with a lower source position arrives.

    Lines are first reduced to the best one per key and month, so copies of a
    line, however many, are combined before they are shuffled.
    """
    best = lines.groupBy(*keys, next_month(F.col("ingested_at")).alias("known_date")).agg(F.min(F.struct("src_line", *columns)).alias("line"))
    before = Window.partitionBy(*keys).orderBy("known_date").rowsBetween(Window.unboundedPreceding, -1)
    lowest = F.min("line.src_line").over(before)
    return best.withColumn("lowest", lowest).where("lowest is null or line.src_line < lowest").select(*keys, "known_date", "line.*")


def monthly_revenue_restatements(
    raw_orders: DataFrame, raw_items: DataFrame, customers: DataFrame, params: RunParams = RunParams()
) -> DataFrame:
    """Every change of a month's delivered revenue or order count as later exports arrived.

    A figure at ``known_date`` (a month start) counts only lines exported before
    it; lines without an export time never become known. Returns year_month,
    known_date, total_revenue, total_orders and revenue_change (against one
    month earlier), for the dates at which either figure changed.
    """
    valid = dict(staging.order_steps(raw_orders, params))["status_filter"]
    times = ("order_purchase_timestamp", "order_delivered_customer_date")
    orders = _versions(valid.where("ingested_at is not null"), ["order_id"], ["customer_id", *times])
    kept = customers.select("customer_id", F.lit(True).alias("kept")).distinct()
    counts = F.col("kept") & F.col("order_delivered_customer_date").isNotNull()
    # the purchase month an order counts for from then on; NULL inside the struct if it doesn't count
    month = F.when(counts, year_month(F.col("order_purchase_timestamp")))
    states = orders.join(kept, "customer_id", "left").select("order_id", "known_date", F.struct(month.alias("month")).alias("state"), F.lit(0).cast(MONEY).alias("added"))

    lines = dict(staging.item_steps(raw_items, params, passed=["ingested_at"]))["amount_filter"]
    items = _versions(lines.where("ingested_at is not null"), ["order_id", "order_item_id"], ["item_total_value"])
    earlier = F.lag("item_total_value", 1, 0).over(Window.partitionBy("order_id", "order_item_id").orderBy("known_date"))
    values = items.select("order_id", "known_date", F.lit(None).cast("struct<month:string>").alias("state"), (F.col("item_total_value") - earlier).cast(MONEY).alias("added"))

    events = states.unionByName(values).groupBy("order_id", "known_date").agg(F.max("state").alias("state"), F.sum("added").alias("added"))
    by_date = Window.partitionBy("order_id").orderBy("known_date")
    held = events.select("order_id", "known_date", F.last("state", ignorenulls=True).over(by_date)["month"].alias("month"), F.sum("added").over(by_date).alias("value"))
    moved = held.select(
        "known_date", "month", "value", F.lag("month").over(by_date).alias("old_month"), F.lag("value").over(by_date).alias("old_value")
    )
    change = lambda month, value, orders: F.struct(F.col(month).alias("year_month"), value.cast(MONEY).alias("value"), F.lit(orders).alias("orders"))
    changes = moved.select("known_date", F.inline(F.array(change("month", F.col("value"), 1), change("old_month", -F.col("old_value"), -1))))
    changes = changes.where("year_month is not null").groupBy("year_month", "known_date").agg(
        F.sum("value").cast(MONEY).alias("revenue_change"), F.sum("orders").alias("order_change")
    )
    so_far = Window.partitionBy("year_month").orderBy("known_date")
    return changes.where("revenue_change <> 0 or order_change <> 0").select(
        "year_month", "known_date", F.sum("revenue_change").over(so_far).cast(MONEY).alias("total_revenue"),
        F.sum("order_change").over(so_far).alias("total_orders"), "revenue_change",
    )


def risk_snapshots(orders: DataFrame, items: DataFrame, customers: DataFrame, params: RunParams = RunParams()) -> DataFrame:
    """Risk category of every customer at every month start since their first order, up to ``as_of``.

    Returns snapshot_date, customer_unique_id and risk_category, each judged by
    the orders placed before that date.
    """
    placed = orders_with_totals(orders.select("order_id", "customer_id", "order_purchase_timestamp").where("order_purchase_timestamp is not null"), items)
    monthly = placed.groupBy("customer_id", next_month(F.col("order_purchase_timestamp")).alias("since")).agg(
        F.max("order_purchase_timestamp").alias("last"), F.sum(F.coalesce("total_order_value", F.lit(0))).alias("spent")
    )
    monthly = monthly.where(midnight(F.col("since")) <= as_of_literal(params.as_of)).join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    by_date = Window.partitionBy("customer_unique_id").orderBy("since")
    until = F.coalesce(F.add_months(F.lead("since").over(by_date), -1), F.trunc(as_of_literal(params.as_of), "month"))
    states = monthly.select("customer_unique_id", "since", until.alias("until"), F.max("last").over(by_date).alias("last"), F.sum("spent").over(by_date).alias("spent"))
    dated = states.select("customer_unique_id", "last", "spent", F.explode(F.sequence("since", "until", F.expr("interval 1 month"))).alias("snapshot_date"))
    idle = days_between(midnight(F.to_date("last")), midnight(F.col("snapshot_date")))
    return dated.select("snapshot_date", "customer_unique_id", risk_category(idle, F.col("spent")).alias("risk_category"))


def risk_category_moves(snapshots: DataFrame) -> DataFrame:
    """Customers per snapshot, category one month earlier (NULL for new customers) and category."""
    earlier = F.lag("risk_category").over(Window.partitionBy("customer_unique_id").orderBy("snapshot_date"))
    moved = snapshots.select("snapshot_date", earlier.alias("previous_category"), "risk_category")
    return moved.groupBy("snapshot_date", "previous_category", "risk_category").agg(F.count("*").alias("customers"))
