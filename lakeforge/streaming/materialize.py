"""A stored, incrementally maintained result of a row-wise transformation."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import matching_paths
from .reader import file_stream

Transform = Callable[[DataFrame], DataFrame]


def definition_of(spark: SparkSession, schema: StructType, transform: Transform) -> str:
    """Fingerprint of what ``transform`` computes, taken from its plan over an empty table.

    Any changed column, constant or condition gives another one, also between sessions.  Code that the plan only names,
    such as the body of a Python UDF, is not seen.
    """
    limit = "spark.sql.debug.maxToStringFields"
    before = spark.conf.get(limit)
    spark.conf.set(limit, str(2**31 - 1))  # else long plans are cut short
    try:
        plan = transform(spark.createDataFrame([], schema))._jdf.queryExecution().analyzed().toString()
    finally:
        spark.conf.set(limit, before)
    # Spark numbers columns and lambda variables anew in each session.
    return hashlib.sha256(re.sub(r"(_\d+)?#\d+L?", "", plan).encode()).hexdigest()[:16]


def refresh_materialized(spark: SparkSession, source: str, schema: StructType, transform: Transform, store: str) -> DataFrame:
    """Bring the stored result of ``transform`` over the Parquet files at ``source`` up to date, and return it.

    Only files added since the last refresh are processed (a file stream run
    once with ``availableNow``).  Each definition has its own folder and checkpoint under ``store``, so a
    changed transformation recomputes everything while the old result stays readable.
    """
    home = f"{store}/{definition_of(spark, schema, transform)}"
    query = transform(file_stream(spark, schema).parquet(source)).writeStream.format("parquet").option("path", f"{home}/data") \
        .option("checkpointLocation", f"{home}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.parquet(f"{home}/data")


def recorded_refresh(spark: SparkSession, source: str, schema: StructType, transform: Transform, store: str, **measures: Column) -> DataFrame:
    """Like ``refresh_materialized``, and enter the refresh in the table at ``<store>/refreshes``.

    An entry has the ``run``, from 1, the ``rows_computed`` by it, the ``rows_stored`` after it, and ``measures`` of the stored result.
    """
    data = f"{store}/{definition_of(spark, schema, transform)}/data"
    known = spark.read.parquet(data).count() if matching_paths(spark, data) else 0
    result = refresh_materialized(spark, source, schema, transform, store)
    run = len(matching_paths(spark, f"{store}/refreshes/run=*/_SUCCESS")) + 1
    stored = F.count(F.lit(1))
    result.agg((stored - known).alias("rows_computed"), stored.alias("rows_stored"), *[m.alias(name) for name, m in measures.items()]) \
        .write.parquet(f"{store}/refreshes/run={run}")
    return result
