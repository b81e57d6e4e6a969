"""A stored table that can be changed as a whole or grow, and is never half-changed.

Its contents lie in ``<home>/version=<n>``; the greatest version that was written to its end is the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import matching_paths


def _latest(spark: SparkSession, home: str, mark: str = "") -> int:
    found = matching_paths(spark, f"{home}/version=*{mark}")
    return max((int(path.removesuffix(mark).rsplit("=", 1)[1]) for path in found), default=0)


def current(spark: SparkSession, home: str) -> DataFrame | None:
    """The table as it is now; None before its first rows."""
    version = _latest(spark, home, "/_SUCCESS")
    return spark.read.parquet(f"{home}/version={version}") if version else None


def replace(df: DataFrame, home: str) -> None:
    """Make ``df``, which may read the table, its next version.  Earlier versions stay readable."""
    df.write.parquet(f"{home}/version={_latest(df.sparkSession, home) + 1}")


def append(df: DataFrame, home: str) -> None:
    """Add rows in new files; stored rows are not touched."""
    version = _latest(df.sparkSession, home, "/_SUCCESS")
    if version:
        df.write.mode("append").parquet(f"{home}/version={version}")
    else:
        replace(df, home)
