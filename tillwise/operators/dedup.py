"""Keep the first line per key, first meaning the lowest source position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str = "src_line") -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order_col``.

    ``row_number() = 1`` is planned as a partial ``WindowGroupLimit`` before
    the shuffle and a final one after it, so a key holding a third of all rows
    reaches its reducer as one row per input partition. Unlike an aggregate
    over a struct of all columns, it lets Catalyst prune the columns a query
    never reads down to the Parquet scan. Exact copies share ``order_col`` and
    are equal, so which copy wins does not matter; NULL keys form one group.
    """
    first = Window.partitionBy(*keys).orderBy(F.col(order_col).asc())
    return df.withColumn("_first", F.row_number().over(first)).where(F.col("_first") == 1).drop("_first")
