"""Distributed operators agree with their single-partition definitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillwise.operators import exact_percentiles, keep_first, ntile, number_rows, tile_by_cuts


def tied_rows(spark, n, seed=3):
    rnd = random.Random(seed)
    # Heavy ties on the leading key: most rows share a handful of values.
    data = [(i, rnd.choice([1, 1, 1, 1, 2, 3, None]), f"id{rnd.randrange(10**6):07d}-{i}") for i in range(n)]
    return spark.createDataFrame(data, "pk long, v int, uid string")


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_number_rows_equals_row_number(spark, partitions):
    df = tied_rows(spark, 2_003)
    order = [F.col("v").desc_nulls_last(), F.col("uid").asc()]
    got = number_rows(df, order, "rn", num_partitions=partitions, total_name="n")
    want = df.withColumn("rn", F.row_number().over(Window.orderBy(*order)))
    assert sorted((r.pk, r.rn) for r in got.collect()) == sorted((r.pk, r.rn) for r in want.collect())
    assert {r.n for r in got.select("n").collect()} == {2_003}


@pytest.mark.parametrize("n", [1, 2, 4, 5, 6, 7, 11, 23, 101])
def test_ntile_equals_builtin(spark, n):
    df = tied_rows(spark, n, seed=n)
    order = [F.col("v").asc_nulls_first(), F.col("uid").asc()]
    got = ntile(df, order, "t", 5)
    want = df.withColumn("t", F.ntile(5).over(Window.orderBy(*order)))
    assert sorted((r.pk, r.t) for r in got.collect()) == sorted((r.pk, r.t) for r in want.collect())


def test_keep_first_takes_lowest_position_and_ignores_copies(spark):
    rows = [
        ("a", 3, "late"),
        ("a", 1, "first"),
        ("a", 1, "first"),  # exact copy of the winner
        ("b", 7, "only"),
        (None, 5, "null key b"),
        (None, 4, "null key a"),
    ]
    df = spark.createDataFrame(rows, "k string, src_line long, payload string")
    got = {(r.k, r.src_line, r.payload) for r in keep_first(df, ["k"]).collect()}
    assert got == {("a", 1, "first"), ("b", 7, "only"), (None, 4, "null key a")}
    assert keep_first(df, ["k"]).columns == df.columns


def test_keep_first_survives_a_dominant_key(spark):
    # one key holds most rows; the plan combines it map-side before the shuffle
    rows = [("hot", i, i % 7) for i in range(5_000, 0, -1)] + [(f"k{i}", i, 0) for i in range(100)]
    df = spark.createDataFrame(rows, "k string, src_line long, x int").repartition(6)
    got = {r.k: r.src_line for r in keep_first(df, ["k"]).collect()}
    assert got["hot"] == 1 and len(got) == 101
    plan = keep_first(df, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_exact_percentiles_match_percentile_cont(spark):
    rnd = random.Random(11)
    values = [(i, round(rnd.uniform(0, 500), 2)) for i in range(997)] + [(2000, None)]
    df = spark.createDataFrame(values, "id long, v double").withColumn("v", F.col("v").cast("decimal(18,2)"))
    got = {r.fraction: r.value for r in exact_percentiles(df, "v", "id", [0.25, 0.5, 0.75]).collect()}
    want = df.agg(*[F.percentile(F.col("v").cast("double"), f).alias(str(f)) for f in (0.25, 0.5, 0.75)]).first()
    for f in (0.25, 0.5, 0.75):
        assert got[f] == pytest.approx(want[str(f)], abs=1e-9)


def test_learned_scores_use_builtin_expressions(spark, data_dir):
    from tillwise.plans import catalog

    sf = str(data_dir / "sf0.001")
    churn = catalog.churn_model(spark, sf)
    plan = churn._jdf.queryExecution().executedPlan().toString()
    assert "ScalaUDF" not in plan and "EvalPython" not in plan
    probs = [r.churn_probability for r in churn.collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)
    clusters = {r.cluster for r in catalog.customer_clusters(spark, sf).collect()}
    assert clusters <= {0, 1, 2, 3} and len(clusters) > 1


@pytest.mark.parametrize("n", [0, 1, 3, 5, 12, 101])
def test_tiles_by_cut_rows_equal_builtin(spark, n):
    value = F.when(F.col("id") % 5 > 0, F.col("id") % 5)
    df = spark.range(n).select("id", value.alias("v"))
    tile = tile_by_cuts(df, F.struct(F.col("v").isNull().alias("last"), (-F.col("v")).alias("less"), "id"))
    want = df.withColumn("t", F.ntile(5).over(Window.orderBy(F.desc_nulls_last("v"), "id")))
    assert sorted(df.withColumn("t", tile).collect(), key=repr) == sorted(want.collect(), key=repr)
