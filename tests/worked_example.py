"""A small marketplace export, made up for the tests, with one of each awkward
case: a person with two accounts, a re-sent order snapshot, a junk approval
time, a re-sent line with another price, zero and negative amounts, junk and
missing product measures, an uncategorised product, and a category with two
English names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillwise.params import RunParams
from tillwise.sources.raw import RAW_SCHEMAS

AS_OF = dt.datetime(2018, 9, 1)
PARAMS = RunParams(as_of=AS_OF)
T0 = dt.datetime(2018, 9, 1, 12, 0, 0)

CUSTOMERS = [
    ("c1", "u1", "01310", "sao paulo", "SP"),
    ("c2", "u1", "01310", "sao paulo", "SP"),
    ("c3", "u2", "20040", "rio de janeiro", "RJ"),
    ("c4", "u3", "30110", "belo horizonte", "MG"),
    ("c5", "u4", "80010", "curitiba", "PR"),
    ("c6", "u5", "40020", "salvador", "BA"),
    ("c7", "u6", "50030", "recife", "PE"),
]

ORDERS = [
    ("o1", "c1", "delivered", "2018-01-01 23:00:00", "2018-01-02 01:00:00", None, "2018-01-03 01:00:00", "2018-01-20 00:00:00"),
    ("o2", "c2", "delivered", "2018-08-20 10:00:00", None, None, "2018-08-25 10:00:00", None),
    ("o3", "c3", "canceled", "2018-05-01 08:00:00", None, None, None, None),
    ("o3", "c3", "shipped", "2018-06-02 08:00:00", "not-a-date", None, "2018-06-05 07:00:00", None),
    ("o4", "c4", "delivered", "2018-06-03 12:00:00", None, None, "2018-06-03 00:00:00", None),
    ("o5", "c5", "canceled", "2018-07-01 09:00:00", None, None, None, None),
    ("o6", "c6", "approved", "2018-07-15 09:00:00", None, None, None, None),
    ("o7", "c7", "delivered", "2018-08-30 09:00:00", None, None, None, None),
]

ITEMS = [
    ("o1", 1, "p1", "s1", "2018-01-05 00:00:00", 500.00, 20.00),
    ("o1", 1, "p1", "s1", None, 999.00, 1.00),
    ("o1", 2, "p3", "s1", None, 10.00, 0.00),
    ("o2", 1, "p1", "s1", None, 40.00, 5.00),
    ("o3", 1, "p2", "s2", None, 80.00, 10.00),
    ("o3", 2, "p2", "s2", None, 0.00, 10.00),
    ("o4", 1, "p1", "s1", None, 95.00, 5.00),
    ("o5", 1, "p2", "s2", None, 30.00, 3.00),
    ("o7", 1, "p1", "s1", None, 25.00, -1.00),
    ("o7", 1, "p1", "s1", None, 25.00, 2.50),
]

PRODUCTS = [
    ("p1", "livros", "10", "100", "1", "500", "20", "10", "5"),
    ("p2", "jogos", None, "abc", "2", "300", "10", None, "10"),
    ("p3", None, "8", "50", "1", "100", "1", "1", "1"),
]

TRANSLATION = [("livros", "books"), ("livros", "volumes"), ("jogos", None)]


def _numbered(rows: list[tuple], with_time: bool) -> list[tuple]:
    out = []
    for i, r in enumerate(rows, start=1):
        out.append((*r, T0 + dt.timedelta(minutes=i), i) if with_time else (*r, i))
    return out


def raw_frames(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "shop_customers": spark.createDataFrame(_numbered(CUSTOMERS, False), RAW_SCHEMAS["shop_customers"]),
        "shop_orders": spark.createDataFrame(_numbered(ORDERS, True), RAW_SCHEMAS["shop_orders"]),
        "shop_order_items": spark.createDataFrame(_numbered(ITEMS, True), RAW_SCHEMAS["shop_order_items"]),
        "shop_products": spark.createDataFrame(_numbered(PRODUCTS, False), RAW_SCHEMAS["shop_products"]),
        "category_translation": spark.createDataFrame(_numbered(TRANSLATION, False), RAW_SCHEMAS["category_translation"]),
    }
