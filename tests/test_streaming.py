"""Streams over raw lines arriving in export order, in several files and runs
with restarts, end equal to batch staging; the incremental refresh equals a
full rebuild."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows
from tillwise.plans import catalog, jobs, staging
from tillwise.plans.model import DERIVED_TABLES
from tillwise.sources.raw import RAW_SCHEMAS, RAW_TABLES, read_raw_table
from tillwise.sources.sinks import read_table
from tillwise.streaming.staged import ORDER_ITEMS, ORDERS, compact_tables, latest_table, merge_batch, stored_lines, stream_daily_orders, stream_stage


def test_order_stream_with_restarts_equals_staging(spark, data_dir, scratch):
    sf = str(data_dir / "sf0.001")
    raw = read_raw_table(spark, sf, "shop_orders")
    src, root = tempfile.mkdtemp(dir=scratch), tempfile.mkdtemp(dir=scratch)
    ordered = raw.orderBy("ingested_at").collect()
    third = len(ordered) // 3
    # Arrivals in export order over three runs of the job; the stream stops after each.
    table = f"{root}/stg"
    for run, chunk in enumerate([ordered[:third], ordered[third : 2 * third], ordered[2 * third :], ordered[:third]]):
        spark.createDataFrame(chunk, raw.schema).repartition(2).write.parquet(f"{src}/run={run}")
        stream_stage(spark, ORDERS, src, table, f"{root}/ckpt", max_files_per_trigger=1)
        if run == 1:
            compact_tables(spark, {"stg_orders": (ORDERS, table)})
    got = latest_table(spark, ORDERS, table).select(*staging.ORDER_COLUMNS)
    assert rows(got.collect()) == rows(catalog.stg_orders(spark, sf).collect())


def test_item_stream_keeps_first_valid_price(spark, data_dir, scratch):
    sf = str(data_dir / "sf0.001")
    raw = read_raw_table(spark, sf, "shop_order_items")
    src, root = tempfile.mkdtemp(dir=scratch), tempfile.mkdtemp(dir=scratch)
    # Late lines first: the newest half arrives before the oldest half.
    ordered = raw.orderBy(F.desc("ingested_at")).collect()
    half = len(ordered) // 2
    for run, chunk in enumerate([ordered[:half], ordered[half:]]):
        spark.createDataFrame(chunk, raw.schema).write.parquet(f"{src}/run={run}")
        stream_stage(spark, ORDER_ITEMS, src, f"{root}/stg", f"{root}/ckpt")
    got = latest_table(spark, ORDER_ITEMS, f"{root}/stg").select(*staging.ITEM_COLUMNS)
    assert rows(got.collect()) == rows(catalog.stg_order_items(spark, sf).collect())


def test_compaction_changes_no_row_even_if_it_stops(spark, scratch):
    source, root = tempfile.mkdtemp(dir=scratch), tempfile.mkdtemp(dir=scratch)
    table = {"stg_orders": (ORDERS, f"{root}/stg")}
    line = lambda order, number: (order, f"c{number}", "delivered", "2022-01-01 10:00:00", None, None, None, None, dt.datetime(2022, 1, 1), number)

    def stream(*lines):
        spark.createDataFrame(lines, RAW_SCHEMAS["shop_orders"]).write.mode("append").parquet(source)
        stream_stage(spark, ORDERS, source, f"{root}/stg", f"{root}/ckpt")

    kept = lambda: {r.order_id: r.src_line for r in latest_table(spark, ORDERS, f"{root}/stg").collect()}
    for number in range(5, 9):
        stream(line("a", number), line(f"b{number}", 10 + number))
    # what a run leaves that stopped while Spark was writing: files in the hidden folder of the job
    stopped = f"{root}/stg-compacted/.spark-staging-stopped/through=2"
    stored_lines(spark, f"{root}/stg").limit(1).drop("batch").write.parquet(stopped)
    assert kept() == {"a": 5, "b5": 15, "b6": 16, "b7": 17, "b8": 18}
    row = compact_tables(spark, table).first()
    assert row.row_count == 5 and row.files_after < row.files_before
    assert kept() == {"a": 5, "b5": 15, "b6": 16, "b7": 17, "b8": 18}
    again = compact_tables(spark, table).first()
    assert (again.row_count, again.files_before, again.files_after) == (5, row.files_after, row.files_after)
    stream(line("a", 3), line("b5", 99))
    stream(line("b6", 1))
    compact_tables(spark, table)
    assert kept() == {"a": 3, "b5": 15, "b6": 1, "b7": 17, "b8": 18}


def test_compaction_never_adds_files(spark, scratch):
    root, setting = tempfile.mkdtemp(dir=scratch), "spark.sql.adaptive.coalescePartitions.enabled"
    lines = spark.range(400).select(F.col("id").cast("string").alias("order_id"), F.col("id").alias("src_line"))
    for batch in range(2):
        merge_batch(ORDERS, lines, batch, f"{root}/stg")
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # from here on every write has several files, as with large batches
    try:
        merge_batch(ORDERS, lines, 2, f"{root}/stg")
        row = compact_tables(spark, {"stg_orders": (ORDERS, f"{root}/stg")}).first()
    finally:
        spark.conf.set(setting, usual)
    assert row.row_count == 400
    assert row.files_after <= row.files_before


def test_daily_counts_follow_staged_orders(spark, data_dir, scratch):
    sf = str(data_dir / "sf0.001")
    raw = read_raw_table(spark, sf, "shop_orders")
    src, root = tempfile.mkdtemp(dir=scratch), tempfile.mkdtemp(dir=scratch)
    ordered = raw.orderBy("ingested_at").collect()
    for run, chunk in enumerate([ordered[: len(ordered) // 2], ordered[len(ordered) // 2 :]]):
        spark.createDataFrame(chunk, raw.schema).repartition(3).write.parquet(f"{src}/run={run}")
        daily = stream_daily_orders(spark, src, root, max_files_per_trigger=2)
    staged = catalog.stg_orders(spark, sf)
    want = staged.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("orders"), F.count("order_delivered_customer_date").alias("delivered_orders")
    )
    assert rows(daily.collect()) == rows(want.collect())


@pytest.mark.parametrize("name", ["stream_daily_orders", "stream_stage_orders", "stream_stage_order_items"])
def test_streams_read_exports_of_several_part_files(spark, data_dir, scratch, name):
    source, folder = str(data_dir / "sf0.001"), tempfile.mkdtemp(dir=scratch)
    for table in ("shop_orders", "shop_order_items"):
        read_raw_table(spark, source, table).repartition(3).write.parquet(f"{folder}/{table}.parquet")
    query = getattr(catalog, name)
    got = rows(query(spark, folder).collect())
    assert got and got == rows(query(spark, source).collect())


def test_incremental_refreshes_equal_full_rebuild(spark, data_dir, scratch):
    sf = str(data_dir / "sf0.001")
    source, root, full = (tempfile.mkdtemp(dir=scratch) for _ in range(3))
    for name in RAW_TABLES:
        df = read_raw_table(spark, sf, name)
        if name == "shop_orders":  # some lines lack their export time
            df = df.withColumn("ingested_at", F.when(F.col("src_line") % 50 != 0, F.col("ingested_at")))
        df.write.parquet(f"{source}/{name}.parquet")
    for until in (dt.datetime(2022, 1, 1), dt.datetime(2022, 9, 1), None, None):
        manifest = jobs.incremental_refresh(spark, source, root, until)
    counts = {r.table_name: r.row_count for r in manifest.collect()}
    jobs.run_etl(spark, source, full)
    for name in (*jobs.STAGED_TABLES, *DERIVED_TABLES):
        sub = "staged" if name in jobs.STAGED_TABLES else "warehouse"
        got, want = (rows(read_table(spark, f"{r}/{sub}", name).collect()) for r in (root, full))
        assert got == want, name
        assert counts[name] == len(want)
