from __future__ import annotations

import decimal
import math

import duckdb

RAW = ("shop_orders", "shop_customers", "shop_order_items", "shop_products", "category_translation")


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def rows(records) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def duckdb_rows(sf_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return rows(con.execute(sql).fetchall())
