"""Helpers shared by the tests: sessions, table folders and result comparison."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb

TABLES = ["loaded_logs", "log_deliveries", "ip_locations", "tweets", "trail_points", "trail_geojson",
          "places", "lot_stock", "wmi_to_manuf", "manuf_to_make", "manuf_plants", "make_model_vds",
          "events", "orders", "lineitem", "part", "customer", "nation", "region"]


def data_folder(scale: str) -> str:
    """Folder of one scale ('sf0.001', 'sf0.01', ...) or 'odd' under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 4)
    if isinstance(v, Decimal):
        return round(float(v), 4)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Spark result equals the SQL result as a multiset of rows, with equal column names."""
    rel = con.sql(sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in rel.columns], \
        (spark_df.columns, rel.columns)
    got = normalized(spark_rows(spark_df))
    want = normalized(rel.fetchall())
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ: missing {missing} extra {extra} "
                             f"(got {sum(got.values())}, want {sum(want.values())})")
    return sum(got.values())
