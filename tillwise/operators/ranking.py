"""Global row numbers, quantile tiles and exact percentiles without a
one-partition window.

A window with an ``ORDER BY`` and no ``PARTITION BY`` sends every row to one
task. Here rows are range-partitioned by the full sort key (unique, so heavy
ties still spread out), sorted within partitions, and numbered locally; the
global number adds the row count of all earlier partitions, taken from a
per-partition count whose size is bounded by the partition count. The ranged
frame is stored first because range bounds are sampled and must not
change between the count and the numbering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.storage import store

_PART = "_rank_part"
_POS = "_rank_pos"


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    num_partitions: int | None = None,
    total_name: str | None = None,
    materialize: bool = True,
) -> DataFrame:
    """Add ``name`` = 1..n in ``order``; ``order`` must be a total order (unique).

    With ``total_name`` the row count n is added as well. Storing is
    not optional in general: Spark's range partitioner may re-sample with a
    seed tied to the plan instance, so two evaluations of the same ranged
    frame can disagree on partition bounds even over materialised input.
    ``materialize=False`` is only for callers that consume the numbering in a
    single evaluation.
    """
    order = list(order)
    # Without a fixed count, adaptive execution may merge adjacent ranges to fit
    # the data; merged ranges stay contiguous and in order, so numbering holds.
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ranged = (
        ranged.sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33))
    )
    if materialize:
        ranged = store(ranged)
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the only single-task window here, bounded by the partition count.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(F.lit(1))).alias("_total"),
    )
    out = ranged.join(F.broadcast(offsets), _PART).withColumn(name, F.col("_offset") + F.col(_POS) + 1)
    if total_name:
        out = out.withColumnRenamed("_total", total_name)
    return out.drop(_PART, _POS, "_offset", "_total")


def ntile_of(rank: Column, total: Column, tiles: int) -> Column:
    """``NTILE(tiles)`` from a 1-based rank and the row count: the first
    ``total % tiles`` tiles get one row more than the rest."""
    q = (total / tiles).cast("long")
    m = total % tiles
    big = m * (q + 1)
    first = ((rank - 1) / (q + 1)).cast("long") + 1
    rest = m + ((rank - 1 - big) / F.greatest(q, F.lit(1))).cast("long") + 1
    return F.when(rank <= big, first).otherwise(rest).cast("int")


def ntile(
    df: DataFrame, order: Sequence[Column], name: str, tiles: int = 5, materialize: bool = True
) -> DataFrame:
    """Add ``name`` = ``NTILE(tiles)`` over ``order`` (a total order)."""
    ranked = number_rows(df, order, "_tile_rank", total_name="_tile_total", materialize=materialize)
    return ranked.withColumn(name, ntile_of(F.col("_tile_rank"), F.col("_tile_total"), tiles)).drop(
        "_tile_rank", "_tile_total"
    )


def tile_by_cuts(df: DataFrame, key: Column, tiles: int = 5) -> Column:
    """``NTILE(tiles)`` in ascending order of ``key``, as an expression on the rows of ``df``.

    ``key`` is a struct that no two rows share. Only keys are sorted, to find the
    first row of each tile; the tile of a row then follows from comparing its
    key with those, so wide rows are neither moved nor sorted.
    """
    keys = number_rows(df.select(key.alias("_key")), [F.col("_key")], "_rank", total_name="_total")
    total = F.col("_total")
    firsts = [k * F.floor(total / tiles) + F.least(F.lit(k), total % tiles) + 1 for k in range(1, tiles)]
    fields = keys.schema["_key"].dataType.fields
    cuts = keys.where(F.col("_rank").isin(*firsts)).select("_key").collect() if firsts else []
    tile = F.lit(1)
    for (cut,) in cuts:
        first = F.struct(*(F.lit(v).cast(f.dataType).alias(f.name) for f, v in zip(fields, cut)))
        tile += F.when(key >= first, 1).otherwise(0)
    return tile


def exact_percentiles(
    df: DataFrame, value: str, tie_key: str, fractions: Sequence[float], materialize: bool = True
) -> DataFrame:
    """Exact percentiles with linear interpolation (``percentile_cont``) of ``value``.

    NULL values are skipped. Returns one row per fraction (``fraction``,
    ``value`` as double). After a distributed numbering only the two
    neighbouring ranks of each cut point are kept, so no task ever holds the
    whole column.
    """
    present = df.where(F.col(value).isNotNull()).select(value, tie_key)
    order = [F.col(value).asc(), F.col(tie_key).asc()]
    ranked = number_rows(present, order, "_r", total_name="_n", materialize=materialize)

    def position(f: Column) -> Column:  # 0-based fractional position of a cut point
        return f * (F.col("_n") - 1)

    def neighbour(f: Column) -> Column:
        p = position(f)
        return (F.col("_r") == F.floor(p) + 1) | (F.col("_r") == F.ceil(p) + 1)

    wanted = None
    for f in fractions:
        cond = neighbour(F.lit(float(f)))
        wanted = cond if wanted is None else wanted | cond
    near = ranked.where(wanted).select(
        F.col(value).cast("double").alias("_v"),
        "_r",
        "_n",
        F.explode(F.array(*[F.lit(float(f)) for f in fractions])).alias("fraction"),
    )
    p = position(F.col("fraction"))
    near = near.where(neighbour(F.col("fraction")))
    picked = near.groupBy("fraction").agg(
        F.max(p).alias("_p"),
        F.max(F.when(F.col("_r") == F.floor(p) + 1, F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_r") == F.ceil(p) + 1, F.col("_v"))).alias("_hi"),
    )
    frac = F.col("_p") - F.floor("_p")
    return picked.select("fraction", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * frac).alias("value"))
