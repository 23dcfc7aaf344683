"""CSV datasets: columns bound by each file's own header, and values with line breaks."""

from __future__ import annotations

from tillwise.plans import catalog, quality
from tillwise.params import RunParams
from tillwise.sources.raw import read_csv_table


def test_each_file_is_bound_by_its_own_header(spark, scratch):
    folder = scratch / "two-headers.csv"
    folder.mkdir()
    (folder / "a.csv").write_text("order_id,customer_id\no1,c1\n")
    (folder / "b.csv").write_text("customer_id,order_id,extra\nc2,o2,x\n")
    rows = {r.order_id: r for r in read_csv_table(spark, str(folder)).collect()}
    assert rows["o1"].customer_id == "c1" and rows["o1"].extra is None
    assert rows["o2"].customer_id == "c2" and rows["o2"].extra == "x"


def test_a_quoted_value_may_hold_a_line_break(spark, scratch):
    path = scratch / "line-break.csv"
    path.write_text('city,state\n"Rio\nGrande",RS\nBelem,PA\n')
    assert {tuple(r) for r in read_csv_table(spark, str(path), multi_line=True).collect()} == {("Rio\nGrande", "RS"), ("Belem", "PA")}


def test_amounts_are_checked_in_whole_cents(spark):
    items = spark.createDataFrame([(0.006, -0.004), (0.004, -0.006)], "price double, freight_value double")
    found = {r.rule: r.violations for r in quality.check_table_rules({"shop_order_items": items}, RunParams()).collect()}
    assert found["min_price"] == 1 and found["freight_non_negative"] == 1


def test_customers_are_numbered_only_for_tables_that_return_the_key(spark, data_dir):
    sf = str(data_dir / "sf0.001")
    plan = catalog.kpi_total_customers(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "shop_orders" not in plan and "ExistingRDD" not in plan
    plan = catalog.customer_tiers(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" not in plan, "a checkpoint was written"
    plan = catalog.mart_monthly_sales(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("shop_orders.parquet") == 1
