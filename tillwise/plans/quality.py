"""Data-quality checks on raw, staged and derived tables.

Every check returns rows of counts; none collects data. The publishing jobs
raise on the checks that must hold (unique keys, non-NULL keys, no negative
product measure) before they overwrite a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import to_money
from tillwise.params import RunParams
from tillwise.plans import staging
from tillwise.plans.model import DERIVED_KEYS, DERIVED_LEVELS, DERIVED_TABLES, Model

MIN_ROWS = {"category_translation": 1}
DEFAULT_MIN_ROWS = 100
# The column of a raw table that should not repeat, and the rule that says so.
_UNIQUE = {
    "shop_orders": ("order_id", "unique_order_id"),
    "shop_customers": ("customer_unique_id", "unique_customer_id"),
    "shop_products": ("product_id", "unique_product_id"),
}


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def count_repeated(df: DataFrame, keys: Sequence[str], alias: str) -> DataFrame:
    """One row: how many key values occur on two or more rows."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.count_if(F.col("_n") > 1).cast("long").alias(alias))


def check_duplicate_customers(raw_customers: DataFrame) -> DataFrame:
    """Person ids on more than one raw line; exact copies count as lines."""
    return count_repeated(raw_customers, ["customer_unique_id"], "duplicate_customer_count")


def check_duplicate_products(raw_products: DataFrame) -> DataFrame:
    return count_repeated(raw_products, ["product_id"], "duplicate_product_count")


def check_order_dates(orders: DataFrame) -> DataFrame:
    """Staged orders delivered or approved before purchase; NULL times never count."""
    purchase = F.col("order_purchase_timestamp")
    bad = (F.col("order_delivered_customer_date") < purchase) | (F.col("order_approved_at") < purchase)
    return orders.agg(F.count_if(F.coalesce(bad, F.lit(False))).cast("long").alias("invalid_order_count"))


def check_table_rules(raw: dict[str, DataFrame], params: RunParams = RunParams()) -> DataFrame:
    """Violations of the declared rules on the raw inputs, one row per table and rule.

    All counts of a table come from one aggregation of it.
    """
    parts = []
    for table in staging.STAGED_FROM_RAW.values():
        if table not in raw:
            continue
        df = raw[table]
        rows, rules = F.count(F.lit(1)), {}
        if table in _UNIQUE:
            key, rule = _UNIQUE[table]
            invalid = F.lit(False)
            if table == "shop_orders":
                invalid = ~F.coalesce(F.col("order_status").isin(*params.valid_statuses), F.lit(False))
                rules["valid_status"] = F.sum("invalid")
            df = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.count_if(invalid).alias("invalid"))
            rows, rules[rule] = F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 1)
        elif table == "shop_order_items":
            price = to_money(F.col("price").cast("double"))  # in whole cents, as staging keeps it
            freight = to_money(F.col("freight_value").cast("double"))
            rules["min_price"] = F.count_if(price.isNull() | (price < 0.01))
            rules["freight_non_negative"] = F.count_if(freight.isNull() | (freight < 0))
        elif table == "category_translation":
            rules["complete"] = F.count_if(F.col("product_category_name_english").isNull())
        rules["min_rows"] = F.when(rows < MIN_ROWS.get(table, DEFAULT_MIN_ROWS), 1).otherwise(0)
        counts = df.agg(*(F.coalesce(c, F.lit(0)).cast("long").alias(rule) for rule, c in rules.items()))
        if table == "category_translation":
            counts = counts.crossJoin(_untranslated_categories(raw))  # both have one row
            counts = counts.withColumn("complete", F.col("complete") + F.col("violations"))
        listed = F.array(*(F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(rule).alias("violations")) for rule in rules))
        parts.append(counts.select(F.inline(listed)))
    return union_all(parts)


def _untranslated_categories(raw: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL product categories with no translation line."""
    translation = raw["category_translation"]
    if "shop_products" not in raw:
        return translation.sparkSession.createDataFrame([(0,)], "violations long")
    categories = raw["shop_products"].where(F.col("product_category_name").isNotNull()).select(
        "product_category_name"
    ).distinct()
    missing = categories.join(translation.select("product_category_name"), "product_category_name", "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("violations"))


# Columns of the facts that must not be NULL besides their keys.
NOT_NULL = {
    "fct_sales": ("customer_sk", "order_date_sk", "order_status"),
    "fct_order_items": ("product_sk", "item_price", "item_freight", "item_total_value"),
}


def _any_null(columns) -> F.Column:
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return cond


def constraint_rows(name: str, df: DataFrame) -> list[DataFrame]:
    """key_unique, key_not_null (and not_null for the facts) of one derived table.

    All counts come from one grouping by the key: repeated keys are groups of
    two or more rows, NULL keys are the groups with a NULL key part, and the
    NOT NULL violations are summed per group on the way.
    """
    keys = list(DERIVED_KEYS[name])
    extra = NOT_NULL.get(name)
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        *([F.count_if(_any_null(extra)).alias("_x")] if extra else []),
    )
    checks = [
        ("key_unique", F.count_if(F.col("_n") > 1)),
        ("key_not_null", F.coalesce(F.sum(F.when(_any_null(keys), F.col("_n"))), F.lit(0))),
    ]
    if extra:
        checks.append(("not_null", F.coalesce(F.sum("_x"), F.lit(0))))
    summary = per_key.agg(*[expr.cast("long").alias(check) for check, expr in checks])
    rows = F.array(*[F.struct(F.lit(check).alias("check"), F.col(check).alias("violations")) for check, _ in checks])
    return [summary.select(F.inline(rows)).select(F.lit(name).alias("table_name"), "check", "violations")]


def check_constraints(model: Model) -> DataFrame:
    """NOT NULL and key uniqueness of the eleven derived tables."""
    model.prepare()
    return union_all([r for name in DERIVED_TABLES for r in constraint_rows(name, model.table(name))])


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL value has no parent row."""
    keys = parent.select(F.col(parent_col).alias(child_col)).distinct()
    return child.where(F.col(child_col).isNotNull()).join(keys, child_col, "left_anti").agg(
        F.count(F.lit(1)).alias("orphans")
    )


def check_foreign_keys(model: Model) -> DataFrame:
    """Orphan rows for each of the nine declared foreign keys."""
    m = model.prepare()
    fks = [
        ("stg_order_items.order_id", m.stg_order_items, "order_id", m.stg_orders, "order_id"),
        ("stg_order_items.product_id", m.stg_order_items, "product_id", m.stg_products, "product_id"),
        ("fct_sales.customer_sk", m.fct_sales, "customer_sk", m.dim_customers, "customer_sk"),
        ("fct_sales.order_date_sk", m.fct_sales, "order_date_sk", m.dim_date, "date_sk"),
        ("fct_order_items.order_id", m.fct_order_items, "order_id", m.fct_sales, "order_id"),
        ("fct_order_items.product_sk", m.fct_order_items, "product_sk", m.dim_products, "product_sk"),
        ("analytics_customer_rfm.customer_sk", m.analytics_customer_rfm, "customer_sk", m.dim_customers, "customer_sk"),
        (
            "analytics_customer_risk_scoring.customer_sk",
            m.analytics_customer_risk_scoring, "customer_sk", m.dim_customers, "customer_sk",
        ),
        (
            "analytics_product_performance.product_sk",
            m.analytics_product_performance, "product_sk", m.dim_products, "product_sk",
        ),
    ]
    return union_all(
        [orphans(c, cc, p, pc).select(F.lit(fk).alias("fk"), F.col("orphans").cast("long")) for fk, c, cc, p, pc in fks]
    )


def data_quality_report(model: Model) -> DataFrame:
    """Every check in one table of (check_name, subject, violations)."""
    raw = model.raw
    parts = [
        check_table_rules(raw, model.params).select(
            F.col("rule").alias("check_name"), F.col("table_name").alias("subject"), "violations"
        ),
        check_constraints(model).select(
            F.col("check").alias("check_name"), F.col("table_name").alias("subject"), "violations"
        ),
        check_foreign_keys(model).select(
            F.lit("foreign_key").alias("check_name"), F.col("fk").alias("subject"), F.col("orphans").alias("violations")
        ),
    ]
    if "shop_customers" in raw:
        parts.append(
            check_duplicate_customers(raw["shop_customers"]).select(
                F.lit("duplicate_customers").alias("check_name"),
                F.lit("shop_customers").alias("subject"),
                F.col("duplicate_customer_count").alias("violations"),
            )
        )
    if "shop_products" in raw:
        parts.append(
            check_duplicate_products(raw["shop_products"]).select(
                F.lit("duplicate_products").alias("check_name"),
                F.lit("shop_products").alias("subject"),
                F.col("duplicate_product_count").alias("violations"),
            )
        )
    parts.append(
        check_order_dates(model.stg_orders).select(
            F.lit("invalid_order_dates").alias("check_name"),
            F.lit("stg_orders").alias("subject"),
            F.col("invalid_order_count").alias("violations"),
        )
    )
    return union_all(parts)


# First reason a raw line is dropped, per table: (reason, step after which the line is gone).
REJECT_REASONS = {
    "shop_orders": ("invalid_status", "status_filter"),
    "shop_order_items": ("invalid_amount", "amount_filter"),
    "shop_products": ("missing_category", "drop_missing_category"),
    "category_translation": ("missing_name", "drop_missing"),
}


def rejected_rows(raw: dict[str, DataFrame], params: RunParams = RunParams()) -> DataFrame:
    """Raw lines absent from their staged table, with the first reason they were dropped.

    One row per distinct (table_name, src_line); exact copies of a kept line
    share its position and are not rejected rows.
    """
    parts = []
    for table, steps_fn in staging.STEPS.items():
        if table not in raw:
            continue
        steps = dict(steps_fn(raw[table], params))
        lines = steps["read"].select("src_line").distinct()
        kept = steps["dedup"].select("src_line")
        gone = lines.join(kept, "src_line", "left_anti")
        if table in REJECT_REASONS:
            reason, step = REJECT_REASONS[table]
            passed = steps[step].select("src_line").distinct().withColumn("_passed", F.lit(True))
            gone = gone.join(passed, "src_line", "left")
            why = F.when(F.col("_passed").isNull(), reason).otherwise("duplicate_key")
        else:
            why = F.lit("duplicate_key")
        parts.append(gone.select(F.lit(table).alias("table_name"), F.col("src_line").cast("long"), why.alias("reason")))
    return union_all(parts)


def reconcile_revenue(model: Model) -> DataFrame:
    """Revenue totals of tables that must agree, and the one allowed gap (lines vs sales)."""
    m = model.prepare(DERIVED_LEVELS[:1])

    def total(df: DataFrame, col: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum(col), F.lit(0)).cast("decimal(18,2)").alias("t"))

    # Keyless forms of the facts carry the same rows and amounts as the keyed tables.
    lines = m.stg_order_items.join(m.stg_products.select("product_id"), "product_id", "left_semi")
    pairs = [
        ("customer_spend_vs_sales", total(m.dim_customers, "total_spent"), total(m.sales_rows, "total_order_value")),
        (
            "category_vs_product",
            total(m.mart_product_sales, "total_revenue"),
            total(m.analytics_product_performance, "total_revenue"),
        ),
        (
            "monthly_marts",
            total(m.mart_monthly_sales, "total_revenue"),
            total(m.analytics_monthly_revenue, "total_revenue"),
        ),
        ("lines_vs_sales", total(lines, "item_total_value"), total(m.sales_rows, "total_order_value")),
    ]
    rows = []
    for check, left, right in pairs:
        one = F.lit(1).alias("_one")
        joined = left.select(one, F.col("t").alias("left_total")).join(
            right.select(one, F.col("t").alias("right_total")), "_one"
        )
        rows.append(
            joined.select(
                F.lit(check).alias("check"),
                "left_total",
                "right_total",
                F.when(F.col("left_total") == F.col("right_total"), 1).otherwise(0).alias("matches"),
            )
        )
    return union_all(rows)
