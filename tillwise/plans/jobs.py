"""Jobs that write tables: staging load, warehouse rebuild, BI export, the
end-to-end ETL run, dashboard refresh, incremental refresh, table creation and
CSV conversion. Each returns a small manifest DataFrame of what it wrote."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import keep_first, run_concurrently
from tillwise.params import RunParams
from tillwise.plans import dashboard, quality, staging
from tillwise.plans.model import DERIVED_LEVELS, DERIVED_TABLES, ROW_BY_ROW, Model
from tillwise.schemas import TABLE_DDL, table_schema
from tillwise.sources.raw import RAW_SCHEMAS, RAW_TABLES, MissingTableError, read_csv_table, read_exports, read_raw_tables
from tillwise.sources.sinks import (
    PublishError,
    data_path,
    export_csv,
    list_datasets,
    publish,
    read_table,
    replace_table,
    table_path,
)

LOG = logging.getLogger(__name__)

STAGED_TABLES = tuple(staging.STAGED_FROM_RAW)
BI_TABLES = (
    "analytics_customer_rfm",
    "analytics_customer_risk_scoring",
    "analytics_monthly_revenue",
    "analytics_product_performance",
    "fct_sales",
    "dim_customers",
)
DASHBOARD_TABLES = (
    "segment_distribution",
    "risk_histogram",
    "risk_category_breakdown",
    "risk_detail",
    "segment_performance",
    "segment_revenue_share",
    "revenue_trend",
    "top_customers",
    "current_month_revenue",
    "mom_growth",
    "customer_slice",
)


def _violations(check: str, counts: DataFrame) -> DataFrame:
    return counts.select(F.lit(check).alias("check"), F.col("violations").cast("long"))


def staged_checks(name: str):
    """Checks a staged table must pass before it is written."""
    keys = list(staging.STAGED_KEYS[name])

    def run(df: DataFrame) -> DataFrame:
        parts = [_violations("key_unique", quality.count_repeated(df, keys, "violations"))]
        if name == "stg_order_items":
            bad = (F.col("price") <= 0) | (F.col("freight_value") < 0)
            parts.append(_violations("amount_range", df.agg(F.count_if(bad).alias("violations"))))
        if name == "stg_products":
            parts.append(_violations("negative_measure", staging.negative_measure_count(df)))
        return quality.union_all(parts)

    return run


# Checks reported but not blocking: untranslated products share one NULL category row.
ALLOWED = {("mart_product_sales", "key_not_null")}


def derived_checks(name: str):
    def run(df: DataFrame) -> DataFrame:
        rows = quality.union_all(quality.constraint_rows(name, df))
        allowed = [check for table, check in ALLOWED if table == name]
        if allowed:
            rows = rows.where(~F.col("check").isin(*allowed))
        return rows.select("check", "violations")

    return run


def _manifest(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(rows, ddl)


def stage_tables(
    raw: dict[str, DataFrame], staged_root: str, params: RunParams = RunParams()
) -> tuple[list[tuple[str, int, int]], list[tuple[str, str, int, int]]]:
    """Clean and write every present raw table; returns sizes and per-step counts.

    Step counts are gathered with observations while the staging job itself
    runs, not by separate counting queries.
    """
    def stage_one(staged_name: str, raw_name: str) -> tuple[tuple, list[tuple]]:
        observed: list[tuple[str, Observation]] = []

        def tap(step: str, df: DataFrame) -> DataFrame:
            obs = Observation(f"{raw_name}:{step}")
            observed.append((step, obs))
            return df.observe(obs, F.count(F.lit(1)).alias("rows"))

        steps = staging.STEPS[raw_name](raw[raw_name], params, tap)
        out = steps[-1][1].select(*staging.STAGED_COLUMNS[staged_name])
        rows_out = publish(out, staged_root, staged_name, staged_checks(staged_name))
        counts = {step: int(obs.get["rows"]) for step, obs in observed}
        audit_rows = [(raw_name, step, no, counts[step]) for no, (step, _) in enumerate(steps, start=1)]
        return (staged_name, counts["read"], rows_out), audit_rows

    present = [(s_name, r_name) for s_name, r_name in staging.STAGED_FROM_RAW.items() if r_name in raw]
    results = run_concurrently([lambda s=s_name, r=r_name: stage_one(s, r) for s_name, r_name in present])
    sizes = [size for size, _ in results]
    audit = [row for _, rows in results for row in rows]
    return sizes, audit


def load_staging(
    spark: SparkSession, raw_dir: str, staged_root: str, params: RunParams = RunParams(), file_format: str = "parquet"
) -> DataFrame:
    """Read the raw tables, clean each, overwrite the staged tables; report their sizes.

    A missing raw table is skipped; a failed check stops the job. The per-step
    row counts are written beside the staged tables as ``stg_row_count_audit``.
    """
    raw = read_exports(spark, raw_dir, file_format)
    sizes, audit = stage_tables(raw, staged_root, params)
    audit_df = _manifest(spark, audit, "table_name string, step string, step_no int, row_count bigint")
    replace_table(audit_df, staged_root, "stg_row_count_audit")
    return _manifest(spark, sizes, "table_name string, rows_in bigint, rows_out bigint")


def read_staged(spark: SparkSession, staged_root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, staged_root, name) for name in STAGED_TABLES}


def build_warehouse_tables(model: Model, warehouse_root: str) -> list[tuple[str, int]]:
    """Publish the eleven derived tables in dependency order, each after its checks.

    Each published table is read back for the tables built on it, so keys are
    fixed once and no upstream work is repeated.
    """
    spark = model.stg_orders.sparkSession
    sizes: dict[str, int] = {}
    for level in DERIVED_LEVELS:
        # tables of one level are built (surrogate keys numbered) and written side by side
        def write(name: str) -> int:
            return publish(model.table(name), warehouse_root, name, derived_checks(name), stored=name in ROW_BY_ROW)

        for name, n in zip(level, run_concurrently([lambda name=name: write(name) for name in level])):
            sizes[name] = n
            if name != "analytics_monthly_revenue":
                model.__dict__[name] = read_table(spark, warehouse_root, name)
        if "fct_sales" in level:  # the monthly figures need no further join of orders and lines
            model.__dict__["sales_rows"] = model.fct_sales
    return [(name, sizes[name]) for name in DERIVED_TABLES]


def build_warehouse(
    spark: SparkSession, staged_root: str, warehouse_root: str, params: RunParams = RunParams()
) -> DataFrame:
    """Rebuild the eleven derived tables from the staged tables; report their sizes."""
    model = Model.from_staged(read_staged(spark, staged_root), params)
    return _manifest(spark, build_warehouse_tables(model, warehouse_root), "table_name string, row_count bigint")


def export_tables(spark: SparkSession, warehouse_root: str, export_root: str) -> list[tuple[str, int, int, str]]:
    def export_one(name: str) -> tuple[str, int, int, str]:
        try:
            n, cols = export_csv(read_table(spark, warehouse_root, name), table_path(export_root, name))
            return name, n, cols, "ok"
        except Exception:  # a failing table is reported and the others still export
            LOG.exception("export of %s failed", name)
            return name, 0, 0, "failed"

    return run_concurrently([lambda name=name: export_one(name) for name in BI_TABLES])


def bi_export(spark: SparkSession, warehouse_root: str, export_root: str) -> DataFrame:
    """Export the dashboard's tables as headered CSV folders; one manifest row per table."""
    return _manifest(
        spark,
        export_tables(spark, warehouse_root, export_root),
        "table_name string, row_count bigint, column_count int, status string",
    )


def read_export(spark: SparkSession, export_root: str, name: str) -> DataFrame:
    """Read an exported table back with its warehouse types."""
    return read_csv_table(spark, table_path(export_root, name), table_schema(name), multi_line=True)


def run_etl(
    spark: SparkSession, raw_dir: str, root: str, params: RunParams = RunParams(), file_format: str = "parquet", multi_line: bool = True
) -> DataFrame:
    """Raw exports to staged tables, warehouse and BI exports with one ``as_of``.

    Writes under ``root``: ``staged/``, ``warehouse/`` and ``exports/``. Any
    failed check raises and no later stage runs. ``file_format="csv"`` reads
    ``<table>.csv`` exports instead of Parquet.
    """
    return run_all_stages(read_exports(spark, raw_dir, file_format, multi_line), root, params).where("stage <> 'extract'")


def etl_from_csv(
    spark: SparkSession, csv_dir: str, root: str, params: RunParams = RunParams(), multi_line: bool = True
) -> DataFrame:
    """``run_etl`` on CSV exports, with the number of rows read from each, kept as table ``run_report`` under ``root``.

    Every raw table must be there, or nothing is written.
    """
    raw = read_exports(spark, csv_dir, "csv", multi_line)
    missing = [name for name in RAW_TABLES if name not in raw]
    if missing:
        raise MissingTableError(f"no export of {', '.join(missing)} in {csv_dir}")
    return write_report(run_all_stages(raw, root, params), root, "run_report")


def run_all_stages(raw: dict[str, DataFrame], root: str, params: RunParams) -> DataFrame:
    """Stage, build and export; (stage, table_name, row_count), with the rows read as stage ``extract``."""
    spark = next(iter(raw.values())).sparkSession
    staged_root, warehouse_root, export_root = (table_path(root, p) for p in ("staged", "warehouse", "exports"))
    sizes, _ = stage_tables(raw, staged_root, params)
    rows = [("extract", staging.STAGED_FROM_RAW[name], read) for name, read, _ in sizes]
    rows += [("staging", name, out) for name, _, out in sizes]
    model = Model.from_staged(read_staged(spark, staged_root), params)
    rows += [("warehouse", name, n) for name, n in build_warehouse_tables(model, warehouse_root)]
    exported = export_tables(spark, warehouse_root, export_root)
    failed = [name for name, _, _, status in exported if status != "ok"]
    if failed:
        raise PublishError(f"export failed for {', '.join(failed)}")
    rows += [("export", name, n) for name, n, _, _ in exported]
    return _manifest(spark, rows, "stage string, table_name string, row_count bigint")


def dashboard_tables(model: Model) -> dict[str, DataFrame]:
    m = model
    return {
        "segment_distribution": dashboard.segment_distribution(m.analytics_customer_rfm),
        "risk_histogram": dashboard.risk_histogram(m.analytics_customer_risk_scoring),
        "risk_category_breakdown": dashboard.risk_category_breakdown(m.analytics_customer_risk_scoring),
        "risk_detail": dashboard.risk_detail(m.analytics_customer_risk_scoring, m.dim_customers),
        "segment_performance": dashboard.segment_performance(m.analytics_customer_rfm, m.analytics_customer_risk_scoring),
        "segment_revenue_share": dashboard.segment_revenue_share(m.analytics_customer_rfm),
        "revenue_trend": dashboard.revenue_trend(m.analytics_monthly_revenue),
        "top_customers": dashboard.top_customers(m.analytics_customer_risk_scoring),
        "current_month_revenue": dashboard.current_month_revenue(m.analytics_monthly_revenue),
        "mom_growth": dashboard.mom_growth(m.analytics_monthly_revenue),
        "customer_slice": dashboard.customer_slice(
            m.dim_customers, m.analytics_customer_rfm, m.analytics_customer_risk_scoring
        ),
    }


def dashboard_refresh(
    spark: SparkSession, staged_root: str, root: str, params: RunParams = RunParams()
) -> DataFrame:
    """Rebuild the warehouse, write the eleven dashboard tables, return the five headline figures.

    Writes ``warehouse/`` and ``dashboard/`` under ``root``; one ``as_of`` for the whole refresh.
    """
    warehouse_root, dashboard_root = table_path(root, "warehouse"), table_path(root, "dashboard")
    model = Model.from_staged(read_staged(spark, staged_root), params)
    build_warehouse_tables(model, warehouse_root)
    for name, df in dashboard_tables(model).items():
        publish(df, dashboard_root, name)
    return dashboard.headline_figures(
        model.dim_customers, model.analytics_customer_risk_scoring, model.analytics_monthly_revenue
    )


# Tables merged from new lines; the kept lines are stored with their source position.
MERGE_KEYS = {"stg_orders": ("order_id",), "stg_order_items": ("order_id", "order_item_id")}


def last_refresh(spark: SparkSession, root: str) -> tuple[int, dt.datetime | None]:
    """Number of the last finished refresh under ``root`` and the export time it reached; (0, None) before the first."""
    try:
        done = spark.read.parquet(table_path(root, "refreshes"))
    except AnalysisException:
        return 0, None
    row = done.agg(F.max(F.struct("run", "reached")).alias("last")).first()
    return (row["last"]["run"], row["last"]["reached"]) if row["last"] else (0, None)


def newest_export(raw: dict[str, DataFrame]) -> dt.datetime:
    """The first moment after every exported order and order line."""
    newest = quality.union_all([raw[staging.STAGED_FROM_RAW[t]].select("ingested_at") for t in MERGE_KEYS if staging.STAGED_FROM_RAW[t] in raw])
    last = newest.agg(F.max("ingested_at").alias("last")).first()["last"]
    return (last or dt.datetime(1970, 1, 1)) + dt.timedelta(microseconds=1)


def incremental_refresh(
    spark: SparkSession, raw_dir: str, root: str, until: dt.datetime | None = None, params: RunParams = RunParams()
) -> DataFrame:
    """Bring the tables under ``root`` up to the lines exported before ``until`` (default: all).

    Only orders and order lines exported since the last refresh are cleaned;
    they are merged by key into the lines kept so far, where the valid line
    with the lowest source position wins even if it comes late. The other
    staged tables and the derived ones are rebuilt from them, so they equal a
    full rebuild. Lines without an export time take part in every refresh,
    which changes nothing once they are merged.

    Kept lines lie in two folders that take turns, and a refresh counts once
    ``refreshes`` names it: one that broke off is simply run again. Repeating
    a window finds no new lines. Returns the size of every table.
    """
    raw = read_raw_tables(spark, raw_dir)
    run, since = last_refresh(spark, root)
    until = until or newest_export(raw)
    if since is not None:
        until = max(until, since)
    kept_root, next_root = (table_path(root, f"kept-lines/{n % 2}") for n in (run, run + 1))
    staged_root = table_path(root, "staged")

    def refresh(staged_name: str, source: DataFrame) -> tuple[str, int]:
        checks = staged_checks(staged_name)
        if staged_name not in MERGE_KEYS:
            return staged_name, publish(staging.STAGERS[staged_name](source, params), staged_root, staged_name, checks)
        exported = F.col("ingested_at")
        is_new = exported < F.lit(str(until)).cast("timestamp_ntz")
        if since is not None:
            is_new &= exported >= F.lit(str(since)).cast("timestamp_ntz")
        lines = staging.STEPS[staging.STAGED_FROM_RAW[staged_name]](source.where(is_new | exported.isNull()), params)[-1][1]
        if run:
            lines = keep_first(read_table(spark, kept_root, staged_name).unionByName(lines), list(MERGE_KEYS[staged_name]))
        replace_table(lines, next_root, staged_name)
        kept = read_table(spark, next_root, staged_name).select(*staging.STAGED_COLUMNS[staged_name])
        return staged_name, publish(kept, staged_root, staged_name, checks, stored=True)

    present = [(s, raw[r]) for s, r in staging.STAGED_FROM_RAW.items() if r in raw]
    sizes = run_concurrently([lambda s=s, source=source: refresh(s, source) for s, source in present])
    sizes += build_warehouse_tables(Model.from_staged(read_staged(spark, staged_root), params), table_path(root, "warehouse"))
    finished = _manifest(spark, [(run + 1, until)], "run int, reached timestamp_ntz")
    finished.coalesce(1).write.mode("append").parquet(table_path(root, "refreshes"))
    return _manifest(spark, sizes, "table_name string, row_count bigint")


def stage_once(model: Model, staged_root: str) -> Model:
    """The same model over staged tables written once, for jobs that read them many times."""
    spark = next(iter(model.staged.values())).sparkSession
    run_concurrently([lambda name=name: publish(model.staged[name], staged_root, name) for name in model.staged])
    return Model({name: read_table(spark, staged_root, name) for name in model.staged}, model.params, model.raw, model.number_customers)


def write_report(report: DataFrame, root: str, name: str) -> DataFrame:
    """Write a report as table ``name`` under ``root`` and return it as written."""
    publish(report, root, name)
    return read_table(report.sparkSession, root, name)


def create_warehouse_tables(spark: SparkSession, root: str, database: str = "tillwise") -> DataFrame:
    """Create the sixteen tables (empty, with their schemas) where absent, and register them.

    Each table is a Parquet folder under ``<root>/<name>`` registered as
    ``<database>.<name>``. Existing tables and data are left as they are.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{table_path(root, database)}.db'")
    rows = []
    for name, ddl in TABLE_DDL.items():
        path = data_path(root, name)
        existed = spark.catalog.tableExists(f"{database}.{name}")
        if not existed:
            try:
                spark.read.parquet(path).limit(0).collect()
            except Exception:  # no data folder yet: write an empty one with the schema
                spark.createDataFrame([], table_schema(name)).write.mode("ignore").parquet(path)
            spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({ddl}) USING parquet LOCATION '{path}'")
        rows.append((name, len(table_schema(name).fields), path, 0 if existed else 1))
    return _manifest(spark, rows, "table_name string, column_count int, location string, created int")


def convert_csv_folder(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Convert every CSV dataset in ``csv_dir`` to a Parquet dataset of the same name.

    Datasets named like a raw table get its types; others are read as text. A
    dataset that holds anything but text, or records of another width than its
    header, is reported as failed, and the rest still convert.
    """

    def convert(name: str) -> tuple[str, int, int, str]:
        source = f"{csv_dir.rstrip('/')}/{name}"
        try:
            try:
                df = read_csv_table(spark, source, RAW_SCHEMAS.get(name), multi_line=True, strict=True)
            except AnalysisException:
                df = read_csv_table(spark, f"{source}.csv", RAW_SCHEMAS.get(name), multi_line=True, strict=True)
            counted = Observation(f"convert:{name}")
            df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(table_path(out_dir, name))
            return name, int(counted.get["rows"]), len(df.columns), "ok"
        except Exception:  # a failing dataset is reported and the others still convert
            LOG.exception("conversion of %s failed", name)
            return name, 0, 0, "failed"

    rows = [convert(name) for name in list_datasets(spark, csv_dir)]
    return _manifest(spark, rows, "dataset string, row_count bigint, column_count int, status string")
