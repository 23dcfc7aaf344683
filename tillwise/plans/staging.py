"""Staging: clean each raw export into its staged table.

Step order matters: filters run before deduplication, so the first *valid*
line of a key wins. Each cleaner returns its named intermediate steps so the
row-count audit and the rejected-rows report follow exactly the same logic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import coerce_measure, parse_time, to_money
from tillwise.operators import keep_first
from tillwise.params import RunParams
from tillwise.sources.raw import require_columns

ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
ORDER_COLUMNS = ("order_id", "customer_id", "order_status", *ORDER_TIMES, "ingested_at", "src_line")
CUSTOMER_COLUMNS = (
    "customer_unique_id", "customer_id", "customer_zip_code_prefix", "customer_city", "customer_state",
)
ITEM_COLUMNS = (
    "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
    "price", "freight_value", "item_total_value",
)
MEASURES = (
    "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g",
    "product_length_cm", "product_height_cm", "product_width_cm",
)
PRODUCT_COLUMNS = ("product_id", "product_category_name", *MEASURES, "product_volume_cm3")
TRANSLATION_COLUMNS = ("product_category_name", "product_category_name_english")

# Staged table name -> raw table name.
STAGED_FROM_RAW = {
    "stg_orders": "shop_orders",
    "stg_customers": "shop_customers",
    "stg_order_items": "shop_order_items",
    "stg_products": "shop_products",
    "stg_category_translation": "category_translation",
}


# Hook called with (step name, frame) after every cleaning step; it may wrap the
# frame, for example to count the rows flowing through while a job runs.
Tap = Callable[[str, DataFrame], DataFrame]


def _no_tap(step: str, df: DataFrame) -> DataFrame:
    return df


def order_steps(raw: DataFrame, params: RunParams = RunParams(), tap: Tap = _no_tap) -> list[tuple[str, DataFrame]]:
    required = ("order_id", "customer_id", "order_status", "order_purchase_timestamp", "src_line")
    require_columns(raw, required, "shop_orders")
    # Lifecycle times and the export time may be absent; they are then NULL.
    cols = [F.col(c) if c in raw.columns else F.lit(None).cast("string").alias(c) for c in ORDER_COLUMNS]
    df = raw.select(*cols)
    if "ingested_at" not in raw.columns:
        df = df.withColumn("ingested_at", F.lit(None).cast("timestamp_ntz"))
    df = tap("read", df)
    parsed = df.withColumns({c: parse_time(F.col(c)) for c in ORDER_TIMES})
    valid = tap("status_filter", parsed.where(F.col("order_status").isin(*params.valid_statuses)))
    staged = tap("dedup", keep_first(valid, ["order_id"]))
    return [("read", df), ("status_filter", valid), ("dedup", staged)]


def stage_orders(raw: DataFrame, params: RunParams = RunParams()) -> DataFrame:
    """Parse the five times, keep valid statuses, keep the first valid line per order."""
    return order_steps(raw, params)[-1][1].select(*ORDER_COLUMNS)


def customer_steps(
    raw: DataFrame, params: RunParams = RunParams(), tap: Tap = _no_tap
) -> list[tuple[str, DataFrame]]:
    df = tap("read", require_columns(raw, (*CUSTOMER_COLUMNS, "src_line"), "shop_customers"))
    staged = tap("dedup", keep_first(df, ["customer_unique_id"]))
    return [("read", df), ("dedup", staged)]


def stage_customers(raw: DataFrame, params: RunParams = RunParams()) -> DataFrame:
    """One account per person: the line with the lowest source position, copied unchanged."""
    return customer_steps(raw)[-1][1].select(*CUSTOMER_COLUMNS)


def item_steps(
    raw: DataFrame, params: RunParams = RunParams(), tap: Tap = _no_tap, passed: Sequence[str] = ()
) -> list[tuple[str, DataFrame]]:
    """Cleaning steps of order lines; the raw columns ``passed`` go through unchanged."""
    cols = ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value")
    df = tap("read", require_columns(raw, (*cols, "src_line", *passed), "shop_order_items"))
    typed = df.select(
        "order_id",
        F.col("order_item_id").cast("int").alias("order_item_id"),
        "product_id",
        "seller_id",
        parse_time(F.col("shipping_limit_date").cast("string")).alias("shipping_limit_date"),
        to_money(F.col("price").cast("double")).alias("price"),
        to_money(F.col("freight_value").cast("double")).alias("freight_value"),
        "src_line",
        *passed,
    )
    valid = typed.where((F.col("price") > 0) & (F.col("freight_value") >= 0)).withColumn(
        "item_total_value", (F.col("price") + F.col("freight_value")).cast("decimal(18,2)")
    )
    valid = tap("amount_filter", valid)
    staged = tap("dedup", keep_first(valid, ["order_id", "order_item_id"]))
    return [("read", df), ("amount_filter", valid), ("dedup", staged)]


def stage_order_items(raw: DataFrame, params: RunParams = RunParams()) -> DataFrame:
    """Amounts to cents, keep positive price and non-negative freight, add the line
    total, keep the first valid line per (order, line number)."""
    return item_steps(raw)[-1][1].select(*ITEM_COLUMNS)


def product_steps(raw: DataFrame, params: RunParams = RunParams(), tap: Tap = _no_tap) -> list[tuple[str, DataFrame]]:
    df = tap("read", require_columns(raw, ("product_id", "product_category_name", *MEASURES, "src_line"), "shop_products"))
    categorised = tap("drop_missing_category", df.where(F.col("product_category_name").isNotNull()))
    coerced = categorised.withColumns({m: coerce_measure(F.col(m).cast("string")) for m in MEASURES}).withColumn(
        "product_volume_cm3", F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")
    )
    staged = tap("dedup", keep_first(coerced, ["product_id"]))
    return [("read", df), ("drop_missing_category", categorised), ("dedup", staged)]


def stage_products(raw: DataFrame, params: RunParams = RunParams()) -> DataFrame:
    """Drop uncategorised products, measures to doubles (bad text is 0), add the
    volume, keep the first line per product."""
    return product_steps(raw)[-1][1].select(*PRODUCT_COLUMNS)


def translation_steps(raw: DataFrame, params: RunParams = RunParams(), tap: Tap = _no_tap) -> list[tuple[str, DataFrame]]:
    df = tap("read", require_columns(raw, (*TRANSLATION_COLUMNS, "src_line"), "category_translation"))
    complete = tap("drop_missing", df.dropna(subset=list(TRANSLATION_COLUMNS)))
    staged = tap("dedup", keep_first(complete, ["product_category_name"]))
    return [("read", df), ("drop_missing", complete), ("dedup", staged)]


def stage_category_translation(raw: DataFrame, params: RunParams = RunParams()) -> DataFrame:
    """Drop incomplete lines, keep the first English name per category (exact text)."""
    return translation_steps(raw)[-1][1].select(*TRANSLATION_COLUMNS)


STEPS = {
    "shop_orders": order_steps,
    "shop_customers": customer_steps,
    "shop_order_items": item_steps,
    "shop_products": product_steps,
    "category_translation": translation_steps,
}

STAGERS = {
    "stg_orders": stage_orders,
    "stg_customers": stage_customers,
    "stg_order_items": stage_order_items,
    "stg_products": stage_products,
    "stg_category_translation": stage_category_translation,
}

STAGED_COLUMNS = {
    "stg_orders": ORDER_COLUMNS,
    "stg_customers": CUSTOMER_COLUMNS,
    "stg_order_items": ITEM_COLUMNS,
    "stg_products": PRODUCT_COLUMNS,
    "stg_category_translation": TRANSLATION_COLUMNS,
}

STAGED_KEYS = {
    "stg_orders": ("order_id",),
    "stg_customers": ("customer_unique_id",),
    "stg_order_items": ("order_id", "order_item_id"),
    "stg_products": ("product_id",),
    "stg_category_translation": ("product_category_name",),
}


def negative_measure_count(staged_products: DataFrame) -> DataFrame:
    """Staged products with a negative measure; staging refuses to publish any."""
    neg = None
    for m in MEASURES:
        cond = F.col(m) < 0
        neg = cond if neg is None else neg | cond
    return staged_products.agg(F.count_if(neg).alias("violations"))
