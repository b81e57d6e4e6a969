"""Table changes expressed as functions from DataFrames to the table's next contents.

Parquet tables have no in-place MERGE, UPDATE or DELETE, so each change returns a
new DataFrame that a caller writes with ``rewrite_table`` (or appends).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import fresh_location
from .windows import deal_finely


def merge_insert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 null_safe: bool = False, dedupe: bool = False,
                 prefer: Sequence[Column] | None = None) -> DataFrame:
    """Source rows whose key is absent from the target (the rows a merge inserts).

    With ``dedupe`` only one source row per key survives: the first by
    ``prefer`` (a list of sort columns).  ``null_safe`` lets NULL key parts
    match each other, and leaves the rows dealt finely by ``keys``, so that a step over the same keys
    does not shuffle them again.  Appending the result to the target is idempotent.
    """
    src = source
    if dedupe:
        src = keep_first(src, keys, prefer or [], null_safe=True)
    if not null_safe:
        return src.join(target.select(*keys), list(keys), "left_anti")
    both = src.withColumn("_stored", F.lit(False)).unionByName(target.select(*keys, F.lit(True).alias("_stored")), allowMissingColumns=True)
    known = deal_finely(both, *keys).withColumn("_known", F.max("_stored").over(Window.partitionBy(*keys)))
    return known.where(~F.col("_known")).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in src.schema])


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
               null_safe: bool = True) -> DataFrame:
    """One row per key: the smallest by ``order`` (NULL key parts form one group).

    A grouped ``min`` over a struct of (order columns, row): the partial
    aggregate keeps one row per key on the map side, so copies of a key
    collapse before the shuffle and a key holding a large share of the rows
    never reaches one task in full.
    """
    others = [c for c in df.columns if c not in keys]
    best = F.min(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in others]))
    g = df.groupBy(*keys).agg(best.alias("_best"))
    return g.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others]).select(*df.columns)


def merge_update(target: DataFrame, source: DataFrame, on: Mapping[str, str],
                 assignments: Mapping[str, Column | str]) -> DataFrame:
    """Update matched target rows; unmatched rows stay as they are.

    ``on`` maps target key columns to source key columns.  ``assignments`` maps
    a target column to a source column name or an expression over ``src.*``
    columns.  Several source rows for one key raise an error when the result is
    computed, whether or not the key is in the target.
    """
    src_keys = list(on.values())
    tgt_keys = list(on.keys())
    counted = source.groupBy(*src_keys).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.first(F.col(v) if isinstance(v, str) else v, ignorenulls=False).alias(f"_new_{k}")
          for k, v in assignments.items()])
    twice = F.raise_error(F.lit("merge source has several rows for one key"))
    src = counted.select(*[F.when(F.col("_n") > 1, twice.cast(source.schema[s].dataType)).otherwise(F.col(s)).alias(f"_key_{i}")
                           for i, s in enumerate(src_keys)],
                         "_n", *[f"_new_{k}" for k in assignments])
    cond = None
    for i, t in enumerate(tgt_keys):
        c = target[t] == src[f"_key_{i}"]
        cond = c if cond is None else cond & c
    joined = target.join(src, cond, "left")
    matched = F.col("_n").isNotNull()
    out = []
    for c in target.columns:
        if c in assignments:
            out.append(F.when(matched, F.col(f"_new_{c}")).otherwise(target[c])
                       .cast(target.schema[c].dataType).alias(c))
        else:
            out.append(target[c])
    return joined.select(*out)


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on rows where ``cond`` is true; every assignment sees the old row."""
    hit = F.coalesce(cond, F.lit(False))
    return df.select(*[
        F.when(hit, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
        if c in assignments else F.col(c) for c in df.columns])


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; a NULL predicate keeps the row."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def add_column(df: DataFrame, name: str, type_name: str, default: Column | None = None) -> DataFrame:
    """Add a column; existing rows take the default or NULL."""
    value = default if default is not None else F.lit(None)
    return df.withColumn(name, value.cast(type_name))


def with_defaults(rows: DataFrame, schema: StructType, defaults: Mapping[str, Column],
                  keep: Sequence[str] = ()) -> DataFrame:
    """Shape rows to a table schema; omitted columns take their default or NULL.

    ``keep`` names extra input columns to carry after the table's columns.
    """
    cols = []
    for f in schema.fields:
        if f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(defaults.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name))
    return rows.select(*cols, *keep)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that occur more than once, with their count."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def rewrite_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a table's next contents to a new location and return them as read from there.

    ``df`` may read the old table.  Its files stay as they are, so a write that
    fails half-way leaves it whole; callers go over to the new table once this returns.
    """
    location = fresh_location(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(location)
    return df.sparkSession.read.parquet(location)


def snapshot(spark: SparkSession, source: DataFrame, location: str) -> DataFrame:
    """Copy a table to its own location; later changes to the source do not reach it."""
    source.write.mode("errorifexists").parquet(location)
    return spark.read.parquet(location)


def publish(df: DataFrame, schema: StructType, location: str) -> DataFrame:
    """Write rows by position into a declared schema at a chosen location."""
    typed = df.toDF(*[f.name for f in schema.fields]).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    typed.write.mode("errorifexists").parquet(location)
    return df.sparkSession.read.schema(schema).parquet(location)
