"""Physical plans keep to built-in operators, push filters into the scan, prune
columns, and rank customers without a one-partition window."""

from __future__ import annotations

import pytest

from tillwise.plans import catalog


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["stg_orders", "dim_customers", "fct_sales", "mart_monthly_sales", "mart_product_sales",
     "analytics_customer_rfm", "analytics_customer_risk_scoring", "seller_revenue", "risk_detail"],
)
def test_no_python_udf(spark, data_dir, name):
    plan = physical(getattr(catalog, name)(spark, str(data_dir / "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_status_filter_reaches_the_scan(spark, data_dir):
    df = catalog.stg_orders(spark, str(data_dir / "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(order_status" in text


def test_monthly_mart_reads_only_needed_columns(spark, data_dir):
    df = catalog.mart_monthly_sales(spark, str(data_dir / "sf0.001"))
    scans = [line for line in physical(df).split("\n") if "FileScan" in line]
    assert scans
    read = " ".join(line.split("ReadSchema:")[-1] for line in scans)
    for unused in ("customer_city", "seller_id", "shipping_limit_date", "product_id", "order_approved_at"):
        assert unused not in read


def test_dedup_combines_map_side(spark, data_dir):
    text = physical(catalog.stg_order_items(spark, str(data_dir / "sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_quintiles_neither_move_nor_sort_customers(spark, data_dir):
    plan = physical(catalog.rfm_five_is_best(spark, str(data_dir / "sf0.001")))
    assert "ExistingRDD" in plan
    assert "Exchange" not in plan and "Sort" not in plan and "Window" not in plan
