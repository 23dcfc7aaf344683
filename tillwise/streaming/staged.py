"""Keep a staged table current from a stream of raw lines.

Every micro-batch is cleaned with the staging rules (parsing and filters),
reduced to its best line per key, and stored in its own folder ``batch=<id>``.
The table is the best line per key of all batches: the valid line with the
lowest source position wins, even when it arrives after a later one. A batch
replayed after a restart overwrites only its own folder, so replays and exact
copies change nothing, and the streaming checkpoint guarantees that no batch is
skipped. ``compact`` joins the older batches into few files while streams and
readers go on.

Daily counts work alike: a batch stores what it changes (+1 for the day of a
newly kept line, -1 for the day of the line it replaces), and the counts are
the sums of all changes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import keep_first
from tillwise.params import RunParams
from tillwise.plans import staging
from tillwise.sources.raw import RAW_SCHEMAS


@dataclass(frozen=True)
class StagedStream:
    """How one raw stream becomes one staged table."""

    raw_table: str
    staged_table: str
    keys: tuple[str, ...]
    # Row-level cleaning up to (not including) the per-key deduplication.
    clean: Callable[[DataFrame, RunParams], DataFrame]


def _clean_orders(raw: DataFrame, params: RunParams) -> DataFrame:
    return dict(staging.order_steps(raw, params))["status_filter"]


def _clean_items(raw: DataFrame, params: RunParams) -> DataFrame:
    return dict(staging.item_steps(raw, params))["amount_filter"]


ORDERS = StagedStream("shop_orders", "stg_orders", ("order_id",), _clean_orders)
ORDER_ITEMS = StagedStream("shop_order_items", "stg_order_items", ("order_id", "order_item_id"), _clean_items)


def _batches(spark: SparkSession, root: str) -> DataFrame | None:
    """What all batches stored under ``root``, or None before the first."""
    try:
        return spark.read.parquet(root)
    except AnalysisException:
        return None


def _file_numbers(df: DataFrame | None, partition: str) -> list[int]:
    """The partition value of each file of a stored table that has one, from the file names alone."""
    found = (re.search(rf"/{partition}=(\d+)/", file) for file in (df.inputFiles() if df is not None else []))
    return [int(m[1]) for m in found if m]


def _numbers(df: DataFrame | None, partition: str) -> list[int]:
    """The partition values of a stored table in ascending order."""
    return sorted(set(_file_numbers(df, partition)))


def stored_lines(spark: SparkSession, root: str) -> DataFrame | None:
    """The best lines of all batches with their ``batch``, or None before the first.

    Batches that have been compacted are read from there, as lines of the last of them.
    """
    batches = _batches(spark, root)
    through = max(_numbers(_batches(spark, f"{root}-compacted"), "through"), default=None)
    if through is None:
        return batches
    joined = spark.read.parquet(f"{root}-compacted/through={through}").withColumn("batch", F.lit(through))
    newer = [f"{root}/batch={n}" for n in _numbers(batches, "batch") if n > through]
    return joined.unionByName(spark.read.option("basePath", root).parquet(*newer)) if newer else joined


def latest_table(spark: SparkSession, spec: StagedStream, root: str) -> DataFrame | None:
    """The staged table after all batches so far, or None before the first."""
    lines = stored_lines(spark, root)
    return None if lines is None else keep_first(lines.drop("batch"), list(spec.keys))


def daily_counts(spark: SparkSession, root: str) -> DataFrame | None:
    """Orders and delivered orders per purchase date after all batches so far."""
    changes = _batches(spark, root)
    if changes is None:
        return None
    sums = [F.sum(c).cast("long").alias(c) for c in ("orders", "delivered_orders")]
    return changes.groupBy("purchase_date").agg(*sums).where(F.col("orders") > 0)


def compact(spark: SparkSession, spec: StagedStream, root: str) -> None:
    """Join all batches but the newest into few files in the folder ``<root>-compacted``.

    The stream may run on: the newest batch, which a restart may write again, is
    left alone. Readers open the joined batches once Spark has put all of them in
    place, and until then the single ones, so a run that stops part-way changes
    nothing. Superseded files are no longer opened but stay where they are.

    Spark sizes the new files as it does any shuffle, so that no task's share grows
    with the table, but there are never more of them than they replace.
    """
    through = max(_numbers(_batches(spark, f"{root}-compacted"), "through"), default=-1)
    numbers = [n for n in _numbers(_batches(spark, root), "batch") if n > through]
    if len(numbers) < 2:
        return
    lines = stored_lines(spark, root)
    old = lines.where(F.col("batch") <= numbers[-2])
    replaced = len(lines.inputFiles()) - sum(n > numbers[-2] for n in _file_numbers(lines, "batch"))
    best = keep_first(old.drop("batch"), list(spec.keys)).coalesce(replaced)
    new = best.withColumn("through", F.lit(numbers[-2])).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    new.partitionBy("through").parquet(f"{root}-compacted")


def compact_tables(spark: SparkSession, tables: Mapping[str, tuple[StagedStream, str]]) -> DataFrame:
    """``compact`` several tables, given as name: (stream, folder).

    Returns table_name, row_count and the files that a reader opens before and after.
    """
    rows = []
    for name, (spec, root) in tables.items():
        before = len(stored_lines(spark, root).inputFiles())
        compact(spark, spec, root)
        rows.append((name, latest_table(spark, spec, root).count(), before, len(stored_lines(spark, root).inputFiles())))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, files_before bigint, files_after bigint")


def merge_batch(
    spec: StagedStream, batch: DataFrame, batch_id: int, table_root: str, daily_root: str | None = None
) -> None:
    """Store the best lines of one cleaned micro-batch (and what they change in the daily counts)."""
    spark = batch.sparkSession
    own = f"{table_root}/batch={batch_id}"
    keep_first(batch, list(spec.keys)).write.mode("overwrite").parquet(own)
    if daily_root is not None:
        earlier = stored_lines(spark, table_root).where(F.col("batch") < batch_id)
        changes = _daily_changes(spark.read.parquet(own), earlier, spec.keys)
        changes.write.mode("overwrite").parquet(f"{daily_root}/batch={batch_id}")


def _day_counts(rows: DataFrame, sign: int) -> DataFrame:
    return rows.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date")).agg(
        (F.count(F.lit(1)) * sign).alias("orders"),
        (F.count("order_delivered_customer_date") * sign).alias("delivered_orders"),
    )


def _daily_changes(best: DataFrame, earlier: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Changes per day when ``best`` joins the lines of earlier batches."""
    times = ("order_purchase_timestamp", "order_delivered_customer_date")
    known = earlier.select(*keys, "src_line", *times).join(best.select(*keys), list(keys), "left_semi")
    old = keep_first(known, keys).select(*keys, F.col("src_line").alias("_old_line"), F.struct(*times).alias("_old"))
    changed = best.join(old, list(keys), "left").where(F.col("_old_line").isNull() | (F.col("src_line") < F.col("_old_line")))
    replaced = changed.where(F.col("_old_line").isNotNull()).select("_old.*")
    return _day_counts(changed, 1).unionByName(_day_counts(replaced, -1))


def export_pattern(source_dir: str, raw_table: str) -> str:
    """Where a stream finds the export of ``raw_table``: one file or a folder of part files.

    Streams take a plain path for a folder, so a single file is only read by a pattern.
    """
    return f"{source_dir.rstrip('/')}/{{{raw_table}}}.parquet"


def stream_stage(
    spark: SparkSession,
    spec: StagedStream,
    source: str,
    table_root: str,
    checkpoint_location: str,
    params: RunParams = RunParams(),
    max_files_per_trigger: int | None = None,
    daily_root: str | None = None,
) -> None:
    """Run the stream over every file now in ``source`` and stop (``availableNow``).

    ``source`` is a folder or a pattern of files and folders, see ``export_pattern``.

    Call again after more files arrive, or after a crash: progress resumes from
    ``checkpoint_location`` without loss or double counting.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[spec.raw_table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    cleaned = spec.clean(reader.parquet(source), params)

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spec, batch, batch_id, table_root, daily_root)

    query = (
        cleaned.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_daily_orders(
    spark: SparkSession,
    source: str,
    root: str,
    params: RunParams = RunParams(),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Staged orders and their running daily counts from the order stream under ``root``."""
    stream_stage(
        spark,
        ORDERS,
        source,
        f"{root}/stg_orders",
        f"{root}/_checkpoint",
        params,
        max_files_per_trigger,
        daily_root=f"{root}/daily_orders",
    )
    return daily_counts(spark, f"{root}/daily_orders")
