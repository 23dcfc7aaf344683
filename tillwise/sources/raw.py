"""Raw export readers.

Raw tables arrive as text where the source file holds text. Columns are bound
by name, with header case and surrounding spaces ignored, never by position.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw table names, in the order staging processes them.
RAW_TABLES = ("shop_orders", "shop_customers", "shop_order_items", "shop_products", "category_translation")

# Typed layout of each raw table. Times and product measures stay text; staging parses them.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": T.StructType(
        [T.StructField(c, T.StringType()) for c in (
            "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
            "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
        )]
        + [T.StructField("ingested_at", T.TimestampNTZType()), T.StructField("src_line", T.LongType())]
    ),
    "shop_customers": T.StructType(
        [T.StructField(c, T.StringType()) for c in (
            "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
        )]
        + [T.StructField("src_line", T.LongType())]
    ),
    "shop_order_items": T.StructType(
        [
            T.StructField("order_id", T.StringType()),
            T.StructField("order_item_id", T.IntegerType()),
            T.StructField("product_id", T.StringType()),
            T.StructField("seller_id", T.StringType()),
            T.StructField("shipping_limit_date", T.StringType()),
            T.StructField("price", T.DoubleType()),
            T.StructField("freight_value", T.DoubleType()),
            T.StructField("ingested_at", T.TimestampNTZType()),
            T.StructField("src_line", T.LongType()),
        ]
    ),
    "shop_products": T.StructType(
        [T.StructField(c, T.StringType()) for c in (
            "product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
            "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
        )]
        + [T.StructField("src_line", T.LongType())]
    ),
    "category_translation": T.StructType(
        [
            T.StructField("product_category_name", T.StringType()),
            T.StructField("product_category_name_english", T.StringType()),
            T.StructField("src_line", T.LongType()),
        ]
    ),
}


# Where a row stood: its file, the start of the file's block, and a number that grows within it.
_PLACE = ("_file", "_block", "_row")


class MalformedExportError(ValueError):
    """An export holds lines that are no text."""


class MissingTableError(FileNotFoundError):
    """A raw table that a job needs is not among the exports."""


class MissingColumnError(ValueError):
    """A raw input lacks a column its cleaning job requires."""


def normalize_columns(df: DataFrame) -> DataFrame:
    """Strip and lower-case column names; values are untouched."""
    return df.toDF(*[c.strip().lower().lstrip("\ufeff") for c in df.columns])


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> DataFrame:
    """Project ``columns`` in order; raise if any is missing."""
    columns = list(columns)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{table}: missing required column(s) {', '.join(missing)}")
    return df.select(*columns)


def read_raw_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` with normalised column names."""
    return normalize_columns(spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet"))


def read_raw_tables(spark: SparkSession, source_dir: str, names: Iterable[str] = RAW_TABLES) -> dict[str, DataFrame]:
    """Read whichever raw tables exist; a missing table is left out of the result."""
    out: dict[str, DataFrame] = {}
    for name in names:
        try:
            out[name] = read_raw_table(spark, source_dir, name)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                raise
    return out


def read_exports(
    spark: SparkSession, source_dir: str, file_format: str = "parquet", multi_line: bool = True
) -> dict[str, DataFrame]:
    """The raw tables in ``source_dir``, from Parquet files or headered CSV exports (``file_format="csv"``).

    ``multi_line`` lets quoted CSV values hold line breaks, at the price of one task per file.
    """
    if file_format not in ("parquet", "csv"):
        raise ValueError(f"exports are read as parquet or csv, not {file_format}")
    raw = read_csv_tables(spark, source_dir, multi_line=multi_line) if file_format == "csv" else read_raw_tables(spark, source_dir)
    if not raw:
        raise FileNotFoundError(f"no exports in {source_dir}")
    return raw


def with_source_position(df: DataFrame, name: str = "src_line") -> DataFrame:
    """Add ``name`` = 1..n in file order to rows read with their ``_PLACE``.

    File path, block start and the row's position inside its split identify
    where each line sat, and a distributed numbering turns that into
    consecutive positions. Exact copies get different positions here; staging
    treats them as separate lines.
    """
    from tillwise.operators.ranking import number_rows

    return number_rows(df, [F.col(c) for c in _PLACE], name).drop(*_PLACE)


def read_csv_tables(
    spark: SparkSession, folder: str, files: dict[str, str] | None = None, multi_line: bool = True
) -> dict[str, DataFrame]:
    """Read the raw tables from headered CSV exports in ``folder``.

    ``files`` maps raw table names to file or folder names (default
    ``<table>.csv``, or else a folder named after the table). Tables whose file
    is missing are left out. Where a file has no ``src_line`` column, all lines
    of the table get one from their order.
    """
    out: dict[str, DataFrame] = {}
    for name in files or RAW_TABLES:
        for file_name in [files[name]] if files else [f"{name}.csv", name]:
            try:
                out[name] = read_csv_table(spark, f"{folder.rstrip('/')}/{file_name}", RAW_SCHEMAS.get(name), multi_line, position="src_line")
                break
            except AnalysisException as err:
                if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                    raise
    return out


def files_by_header(spark: SparkSession, path: str) -> tuple[list[list[str]], int]:
    """The files of a CSV dataset, those with the same first line together; and how many lines are no text."""
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    header = F.first(F.when(F.col("file_block_start") == 0, F.col("value")), ignorenulls=True)
    no_text = ~F.is_valid_utf8("value") | F.contains("value", F.lit("\x00"))
    files = lines.groupBy("file_path").agg(header.alias("header"), F.count_if(no_text).alias("no_text"))
    groups: dict[str, list[str]] = {}
    broken = 0
    for row in files.orderBy("file_path").collect():  # a row per file, which the driver lists anyway
        groups.setdefault(row.header, []).append(unquote(row.file_path))
        broken += row.no_text
    return list(groups.values()), broken


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multi_line: bool = False,
    strict: bool = False,
    position: str | None = None,
) -> DataFrame:
    """Read a headered CSV dataset (a file or a folder of part files).

    Every field is read as text and then converted by column name. Each file is
    bound by its own header, so files may order their columns differently. With
    ``multi_line`` quoted values may hold line breaks, and a file is then read
    by one task. Doubled quotes inside quoted fields are unescaped and
    surrounding spaces inside values are kept. Unparseable values become NULL
    instead of failing the read. Columns the schema does not name pass through
    as text.

    With ``strict``, lines that are no text fail at once, and records with more
    or fewer fields than the header fail the job that reads them. ``position``
    names a column that is filled from the order of lines unless all files have it.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        # An unquoted empty field is NULL and a quoted one ("") is empty text:
        # a null marker that cannot occur in text keeps the two apart.
        .option("nullValue", "\u0000")
    )
    groups, no_text = files_by_header(spark, path)
    if strict and no_text:
        raise MalformedExportError(f"{path}: {no_text} line(s) are not text")
    row = F.monotonically_increasing_id()
    place = [F.col(c).alias(name) for c, name in zip(("_metadata.file_path", "_metadata.file_block_start"), _PLACE)]
    parts = [normalize_columns(reader.csv(files).select("*", *place, row.alias(_PLACE[2]))) for files in groups or [path]]
    numbered = position is not None and not all(position in part.columns for part in parts)
    parts = [part.drop(position or "") if numbered else part.drop(*_PLACE) for part in parts]
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    if numbered:
        df = with_source_position(df, position)
    if schema is None:
        return df
    typed = [
        (F.col(f.name).try_cast(f.dataType) if f.dataType != T.StringType() else F.col(f.name)).alias(f.name)
        for f in schema.fields
        if f.name in df.columns
    ]
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    return df.select(*typed, *extra)
