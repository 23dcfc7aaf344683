"""Column expressions: time parsing, calendar parts, money and measures."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillwise.functions import coerce_measure, day_of_week, mean_money, parse_time, to_money, week_of_year


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"x {ddl}")


def test_parse_time(spark):
    cases = {
        "2021-03-04 05:06:07": dt.datetime(2021, 3, 4, 5, 6, 7),
        " 2021-03-04T05:06:07 ": dt.datetime(2021, 3, 4, 5, 6, 7),
        "2021-03-04": dt.datetime(2021, 3, 4),
        "2021-02-30 00:00:00": None,
        "2021-03-04 24:00:00": None,
        "not-a-date": None,
        "2021-03-04 05:06": None,
        "2021/03/04": None,
        "": None,
        None: None,
    }
    df = one_column(spark, list(cases), "string").select("x", parse_time(F.col("x")).alias("t"))
    assert {r.x: r.t for r in df.collect()} == cases


def test_week_of_year_and_day_of_week_follow_monday_first_weeks(spark):
    start = dt.date(1999, 12, 20)
    days = [start + dt.timedelta(days=i) for i in range(3 * 366 + 20)]
    df = one_column(spark, days, "date").select("x", week_of_year(F.col("x")).alias("w"), day_of_week(F.col("x")).alias("d"))
    for r in df.collect():
        assert r.w == int(r.x.strftime("%W")), r.x
        assert r.d == int(r.x.strftime("%w")), r.x


def test_to_money_rounds_half_up_and_drops_nan(spark):
    df = one_column(spark, [1.005, 2.675, 10.0, float("nan"), None, -0.004], "double")
    got = [r.m for r in df.select(to_money(F.col("x")).alias("m")).collect()]
    assert got == [Decimal("1.01"), Decimal("2.68"), Decimal("10.00"), None, None, Decimal("0.00")]


def test_mean_money_is_exact_half_up(spark):
    df = spark.createDataFrame(
        [(Decimal("0.05"), 2), (Decimal("0.03"), 2), (Decimal("10.00"), 3), (Decimal("1.00"), 0), (Decimal("-0.05"), 2)],
        "s decimal(18,2), n long",
    )
    got = [r.m for r in df.select(mean_money(F.col("s"), F.col("n")).alias("m")).collect()]
    assert got == [Decimal("0.03"), Decimal("0.02"), Decimal("3.33"), None, Decimal("-0.03")]


def test_coerce_measure(spark):
    cases = {"12": 12.0, " 7.5 ": 7.5, "-3": -3.0, "1,5": 0.0, "NA": 0.0, "NaN": 0.0, "abc": 0.0, "": 0.0, None: 0.0, "n/d": 0.0}
    df = one_column(spark, list(cases), "string").select("x", coerce_measure(F.col("x")).alias("m"))
    assert {r.x: r.m for r in df.collect()} == cases
