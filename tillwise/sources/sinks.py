"""Writers: checked overwrites of warehouse tables, CSV exports, format
conversion and table creation. Every output location is a path argument."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.storage import store

# A check returns rows of (check, violations); any positive count blocks publishing.
Check = Callable[[DataFrame], DataFrame]


class PublishError(RuntimeError):
    """A table failed a check; its previous version was left in place."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def data_path(root: str, name: str) -> str:
    """The folder that holds the current version of table ``name``."""
    return f"{table_path(root, name)}/version=current"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(data_path(root, name))


def replace_table(df: DataFrame, root: str, name: str) -> int:
    """Write ``df`` as the current version of table ``name``; returns its rows.

    Spark writes the new files in a hidden folder of the job and puts that in
    the place of the current version when all of them are complete, so a job
    stopped while writing leaves the previous version readable. Only an empty
    table is written straight to its place.
    """
    counted = Observation(f"publish:{name}")
    new = df.observe(counted, F.count(F.lit(1)).alias("rows")).withColumn("version", F.lit("current"))
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(table_path(root, name))
    rows = int(counted.get["rows"])
    if not rows:  # no new version took the place of the old one
        df.limit(0).write.mode("overwrite").parquet(data_path(root, name))
    return rows


def publish(df: DataFrame, root: str, name: str, check: Check | None = None, stored: bool = False) -> int:
    """Overwrite table ``name`` under ``root`` with ``df`` after ``check`` passes.

    The frame is stored once in the shared checkpoint folder, checked
    there, and only then written, so a failed check leaves the previous table
    untouched and the checks do not recompute the table. A frame that is read
    from files, row by row, needs no such copy: pass ``stored``. Returns the row count.
    """
    ready = df if check is None or stored else store(df)
    if check is not None:
        failed = [r for r in check(ready).collect() if r["violations"]]
        if failed:
            detail = ", ".join(f"{r['check']}={r['violations']}" for r in failed)
            raise PublishError(f"{name}: {detail}; previous table kept")
    return replace_table(ready, root, name)


def export_csv(df: DataFrame, path: str) -> tuple[int, int]:
    """Write ``df`` as a headered CSV folder, replacing an earlier export.

    Returns (rows written, columns).
    """
    counted = Observation(f"export:{path}")
    (
        df.observe(counted, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return int(counted.get["rows"]), len(df.columns)


def list_datasets(spark: SparkSession, folder: str, suffix: str = ".csv") -> list[str]:
    """Names of the datasets in ``folder``: ``<name>.csv`` files and ``<name>/`` folders of part files.

    The listing reads file paths only (the binary-file source skips file
    contents when they are not selected), on any file system Spark can read.
    """
    base = folder.rstrip("/")
    try:
        paths = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(base)
            .select("path")
        )
    except AnalysisException:
        return []
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _path_tail_pattern(base) + "/", "")
    first = F.split(rel, "/").getItem(0)
    nested = F.size(F.split(rel, "/")) > 1
    name = F.when(nested, first).otherwise(F.regexp_replace(first, _escape(suffix) + "$", ""))
    keep = nested | first.endswith(suffix)
    part_name = F.element_at(F.split(rel, "/"), -1)
    visible = ~(part_name.startswith("_") | part_name.startswith("."))
    rows = paths.where(keep & visible).select(name.alias("name")).distinct().collect()
    return sorted(r["name"] for r in rows)


def _escape(text: str) -> str:
    import re

    return re.escape(text)


def _path_tail_pattern(base: str) -> str:
    """Regex matching the end of ``base`` inside a fully qualified path."""
    tail = base.split("://", 1)[-1].lstrip("/")
    return _escape(tail)
