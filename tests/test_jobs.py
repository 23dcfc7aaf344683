"""Jobs that write tables: reruns are identical, failed checks keep the previous
table, exports round-trip, CSV folders convert, tables are created."""

from __future__ import annotations

import random
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows
from tillwise.__main__ import main
from tillwise.plans import catalog, jobs
from tillwise.plans.model import DERIVED_TABLES
from tillwise.sources.raw import RAW_TABLES, read_raw_table
from tillwise.sources.sinks import PublishError, export_csv, publish, read_table


def fresh(scratch, name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir=scratch)


@pytest.fixture(scope="module")
def etl(spark, data_dir, scratch):
    root = fresh(scratch, "etl")
    manifest = jobs.run_etl(spark, str(data_dir / "sf0.001"), root)
    return root, {(r.stage, r.table_name): r.row_count for r in manifest.collect()}


def test_run_etl_writes_every_stage(etl, spark, data_dir):
    root, counts = etl
    stages = {s for s, _ in counts}
    assert stages == {"staging", "warehouse", "export"}
    assert {t for s, t in counts if s == "warehouse"} == set(DERIVED_TABLES)
    sf = str(data_dir / "sf0.001")
    for name in ("stg_orders", "dim_customers", "analytics_customer_rfm"):
        stage = "staging" if name.startswith("stg") else "warehouse"
        assert counts[(stage, name)] == getattr(catalog, name)(spark, sf).count()


def test_rerun_gives_identical_tables(etl, spark, data_dir, scratch):
    root, _ = etl
    again = fresh(scratch, "etl-again")
    jobs.run_etl(spark, str(data_dir / "sf0.001"), again)
    for name in ("stg_order_items", "dim_customers", "fct_sales", "fct_order_items", "analytics_customer_rfm"):
        sub = "staged" if name.startswith("stg") else "warehouse"
        first = read_table(spark, f"{root}/{sub}", name).collect()
        second = read_table(spark, f"{again}/{sub}", name).collect()
        assert rows(first) == rows(second), name


def test_monthly_figures_are_built_from_the_order_fact(spark, data_dir, scratch, monkeypatch):
    sf, root, inputs = str(data_dir / "sf0.001"), fresh(scratch, "etl-monthly"), {}

    def noting(df, root, name, *args, **options):
        inputs[name] = df.inputFiles()
        return publish(df, root, name, *args, **options)

    monkeypatch.setattr(jobs, "publish", noting)
    jobs.run_etl(spark, sf, root)
    for name, source in (("mart_monthly_sales", "fct_sales"), ("analytics_monthly_revenue", "mart_monthly_sales")):
        assert inputs[name] and all(f"/{source}/" in file for file in inputs[name])
        assert rows(read_table(spark, f"{root}/warehouse", name).collect()) == rows(getattr(catalog, name)(spark, sf).collect())


def test_export_round_trip(etl, spark):
    root, counts = etl
    for name in jobs.BI_TABLES:
        back = jobs.read_export(spark, f"{root}/exports", name)
        original = read_table(spark, f"{root}/warehouse", name)
        assert rows(back.collect()) == rows(original.collect()), name
        assert counts[("export", name)] == original.count()


def test_failed_check_keeps_previous_table(spark, scratch):
    root = fresh(scratch, "publish")
    good = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    publish(good, root, "t")
    bad = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int")

    def unique_k(df):
        return df.groupBy("k").count().agg(F.count_if(F.col("count") > 1).alias("violations")).select(
            F.lit("key_unique").alias("check"), "violations"
        )

    with pytest.raises(PublishError):
        publish(bad, root, "t", unique_k)
    assert sorted(tuple(r) for r in read_table(spark, root, "t").collect()) == [("a", 1), ("b", 2)]


def test_a_stopped_write_leaves_the_previous_table(spark, scratch):
    root = fresh(scratch, "stopped")
    publish(spark.range(3), root, "t")
    stopped = spark.range(100).repartition(4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish(stopped, root, "t")
    assert read_table(spark, root, "t").count() == 3
    assert publish(spark.range(0), root, "t") == 0 and read_table(spark, root, "t").count() == 0


def test_negative_measure_stops_staging(spark, scratch):
    products = spark.createDataFrame(
        [("p1", "livros", "10", "10", "1", "-5", "1", "1", "1", 1)],
        "product_id string, product_category_name string, product_name_lenght string, "
        "product_description_lenght string, product_photos_qty string, product_weight_g string, "
        "product_length_cm string, product_height_cm string, product_width_cm string, src_line long",
    )
    with pytest.raises(PublishError):
        jobs.stage_tables({"shop_products": products}, fresh(scratch, "neg"))


def test_missing_required_column_fails(spark, scratch):
    from tillwise.sources.raw import MissingColumnError

    orders = spark.createDataFrame([("o1", "c1", 1)], "order_id string, customer_id string, src_line long")
    with pytest.raises(MissingColumnError):
        jobs.stage_tables({"shop_orders": orders}, fresh(scratch, "missing"))


def test_convert_csv_folder(spark, data_dir, scratch):
    csv_dir, out_dir = fresh(scratch, "csv"), fresh(scratch, "parquet")
    sf = str(data_dir / "sf0.001")
    for name in RAW_TABLES:
        read_raw_table(spark, sf, name).write.mode("overwrite").option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(
            f"{csv_dir}/{name}"
        )
    # a dataset that is not CSV text at all still lets the others convert
    spark.range(1000).write.parquet(f"{csv_dir}/broken.csv")
    with open(f"{csv_dir}/noise.csv", "wb") as fh:
        fh.write(random.Random(1).randbytes(5000))
    with open(f"{csv_dir}/ragged.csv", "w") as fh:
        fh.write("a,b\n1,2\n3\n")
    manifest = {r.dataset: r for r in jobs.convert_csv_folder(spark, csv_dir, out_dir).collect()}
    assert {name for name, r in manifest.items() if r.status == "failed"} == {"broken.csv", "noise", "ragged"}
    for name in RAW_TABLES:
        assert manifest[name].status == "ok"
        assert manifest[name].row_count == read_raw_table(spark, sf, name).count()
        back = spark.read.parquet(f"{out_dir}/{name}")
        assert rows(back.collect()) == rows(read_raw_table(spark, sf, name).collect()), name


def test_create_warehouse_tables_is_idempotent(spark, scratch):
    root = fresh(scratch, "tables")
    first = {r.table_name: r.created for r in jobs.create_warehouse_tables(spark, root, "tw_test").collect()}
    assert len(first) == 16 and set(first.values()) == {1}
    second = {r.table_name: r.created for r in jobs.create_warehouse_tables(spark, root, "tw_test").collect()}
    assert set(second.values()) == {0}
    assert spark.table("tw_test.dim_customers").columns[0] == "customer_sk"


def test_dashboard_refresh_matches_cards(spark, data_dir, scratch):
    sf = str(data_dir / "sf0.001")
    staged = fresh(scratch, "staged")
    jobs.load_staging(spark, sf, staged)
    root = fresh(scratch, "dash")
    row = jobs.dashboard_refresh(spark, staged, root).first()
    assert row.total_customers == catalog.kpi_total_customers(spark, sf).first()[0]
    assert row.critical_customers == catalog.kpi_critical_customers(spark, sf).first()[0]
    assert row.total_revenue == catalog.kpi_total_revenue(spark, sf).first()[0]
    for name in jobs.DASHBOARD_TABLES:
        assert read_table(spark, f"{root}/dashboard", name).count() == getattr(catalog, name)(spark, sf).count()


def test_csv_exports_without_positions_stage_in_file_order(spark, scratch):
    from tillwise.plans.model import Model
    from tillwise.sources.raw import read_csv_tables

    folder = fresh(scratch, "csv-exports")
    # made-up export in two files; the later line of o1 must lose to the earlier one
    with open(f"{folder}/part1.csv", "w") as fh:
        fh.write("Order_ID , customer_id,order_status,order_purchase_timestamp\n")
        fh.write('o1,c1,delivered,2020-01-01 10:00:00\no2,c2,"shipped",2020-01-02T11:00:00\n')
    with open(f"{folder}/part2.csv", "w") as fh:
        fh.write("order_id,customer_id,order_status,order_purchase_timestamp\n")
        fh.write("o1,c9,delivered,2020-03-01 10:00:00\no3,c3,NA,2020-01-03\n")
    raw = read_csv_tables(spark, folder, {"shop_orders": "part*.csv"})
    positions = sorted((r.order_id, r.customer_id, r.src_line) for r in raw["shop_orders"].collect())
    assert positions == [("o1", "c1", 1), ("o1", "c9", 3), ("o2", "c2", 2), ("o3", "c3", 4)]
    staged = {r.order_id: r.customer_id for r in Model.from_raw_frames(raw).stg_orders.collect()}
    assert staged == {"o1": "c1", "o2": "c2"}


def test_capped_risk_score(spark):
    from tests.worked_example import AS_OF, raw_frames
    from tillwise.params import RunParams
    from tillwise.plans.model import Model

    model = Model.from_raw_frames(raw_frames(spark), RunParams(as_of=AS_OF.replace(year=2020), cap_score=True))
    scores = [r.risk_score for r in model.analytics_customer_risk_scoring.collect()]
    assert None in scores and max(s for s in scores if s is not None) == 1.0


def test_constraint_counts(spark):
    from tillwise.plans.quality import constraint_rows, union_all

    # made-up fact rows: o1 twice, one NULL key, one NULL product key
    df = spark.createDataFrame(
        [("o1", 1, 1, 1.0, 1.0, 2.0), ("o1", 1, 2, 1.0, 1.0, 2.0), (None, 1, 3, 1.0, 1.0, 2.0), ("o2", 1, None, 1.0, 1.0, 2.0)],
        "order_id string, item_sequence int, product_sk long, item_price double, item_freight double, item_total_value double",
    )
    got = {r.check: r.violations for r in union_all(constraint_rows("fct_order_items", df)).collect()}
    assert got == {"key_unique": 1, "key_not_null": 1, "not_null": 1}


def test_negative_measure_fails_the_product_query(spark, data_dir, scratch):
    folder = fresh(scratch, "negative")
    products = read_raw_table(spark, str(data_dir / "sf0.001"), "shop_products")
    products.withColumn("product_weight_g", F.lit("-5")).write.parquet(f"{folder}/shop_products.parquet")
    with pytest.raises(PublishError):
        catalog.stg_products(spark, folder)


def test_command_runs_on_csv_exports(etl, spark, data_dir, scratch):
    folder, root = fresh(scratch, "csv-run"), fresh(scratch, "csv-etl")
    for name in RAW_TABLES:
        export_csv(read_raw_table(spark, str(data_dir / "sf0.001"), name), f"{folder}/{name}.csv")
    assert main(["run_etl", folder, root, "--format", "csv"]) == 0
    for name in ("dim_customers", "fct_order_items", "mart_monthly_sales"):
        got, want = (read_table(spark, f"{r}/warehouse", name).collect() for r in (root, etl[0]))
        assert rows(got) == rows(want), name
    assert main(["run_etl", f"{folder}/nothing-here", root, "--format", "csv"]) == 1


def test_etl_from_csv_keeps_line_breaks_and_needs_every_table(etl, spark, data_dir, scratch):
    folder, root = fresh(scratch, "csv-run"), fresh(scratch, "csv-etl")
    for name in RAW_TABLES:
        raw = read_raw_table(spark, str(data_dir / "sf0.001"), name)
        if name == "shop_customers":  # made-up values that CSV has to quote
            raw = raw.withColumn("customer_city", F.when(F.col("src_line") % 2 == 0, F.concat(F.lit('São "X",\n\n'), "customer_city")).otherwise(F.lit("")))
        export_csv(raw, f"{folder}/{name}")
    report = {(r.stage, r.table_name): r.row_count for r in jobs.etl_from_csv(spark, folder, root).collect()}
    assert {k: n for k, n in report.items() if k[0] != "extract"} == etl[1]
    assert report["extract", "shop_customers"] == read_raw_table(spark, str(data_dir / "sf0.001"), "shop_customers").count()
    cities = [r.customer_city for r in read_table(spark, f"{root}/staged", "stg_customers").collect()]
    assert "" in cities and any(c and c.startswith('São "X",\n\n') for c in cities)
    assert all(c == "" or c is None or c.startswith("São") for c in cities)

    lacking = fresh(scratch, "csv-lacking")
    export_csv(spark.range(1), f"{lacking}/shop_orders.csv")
    assert main(["etl_from_csv", lacking, f"{root}/none"]) == 1
    assert not Path(f"{root}/none").exists()
