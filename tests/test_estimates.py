"""Sketch-based queries against exact brute-force answers, and the data-quality
report against the checks it gathers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tillwise.plans import catalog


@pytest.fixture(scope="module")
def sf(data_dir):
    return str(data_dir / "sf0.01")


def test_distinct_buyers_within_five_percent(spark, sf):
    exact = {
        r.ym: r.n
        for r in catalog.stg_orders(spark, sf)
        .groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("ym"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    got = {r.year_month: r.buyers_estimate for r in catalog.approx_distinct_buyers_by_month(spark, sf).collect()}
    assert set(got) == set(exact)
    for ym, n in exact.items():
        assert abs(got[ym] - n) <= 0.05 * n, ym


def test_spend_percentiles_rank_within_one_percent(spark, sf):
    spends = sorted(r.total_spent for r in catalog.dim_customers(spark, sf).where("total_orders > 0").collect())
    n = len(spends)
    for r in catalog.approx_spend_percentiles(spark, sf).collect():
        target = math.ceil(r.percentile / 100 * n)
        ranks = [i + 1 for i, v in enumerate(spends) if v == r.value]
        assert ranks, r
        assert min(abs(k - target) for k in ranks) <= 0.01 * n, r


def test_top_products_catch_every_heavy_product(spark, sf):
    lines = catalog.fct_order_items(spark, sf)
    products = catalog.dim_products(spark, sf)
    exact = {
        r.product_id: r.n
        for r in lines.join(products, "product_sk").groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    total = sum(exact.values())
    got = {r.product_id: r.approx_lines for r in catalog.approx_top_products(spark, sf).collect()}
    assert len(got) <= 10
    for pid, n in exact.items():
        if n > 0.01 * total:
            assert pid in got, pid
    for pid, n in got.items():
        assert abs(n - exact[pid]) <= 0.001 * total


def test_quality_report_gathers_each_check(spark, sf):
    report = {(r.check_name, r.subject): r.violations for r in catalog.data_quality_report(spark, sf).collect()}
    for r in catalog.check_table_rules(spark, sf).collect():
        assert report[(r.rule, r.table_name)] == r.violations
    for r in catalog.check_constraints(spark, sf).collect():
        assert report[(r.check, r.table_name)] == r.violations
    for r in catalog.check_foreign_keys(spark, sf).collect():
        assert report[("foreign_key", r.fk)] == r.orphans
    assert report[("duplicate_customers", "shop_customers")] == catalog.check_duplicate_customers(spark, sf).first()[0]
    assert report[("duplicate_products", "shop_products")] == catalog.check_duplicate_products(spark, sf).first()[0]
    assert report[("invalid_order_dates", "stg_orders")] == catalog.check_order_dates(spark, sf).first()[0]
    assert len(report) == 12 + 24 + 9 + 3
