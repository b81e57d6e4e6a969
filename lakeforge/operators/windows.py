"""Neighbouring rows in very large groups, and tasks small enough to sort theirs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deal_finely(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows by ``keys`` to four times the usual number of partitions.

    A window or an aggregate over the same keys then runs where the rows are, and its tasks sort a quarter of the rows.
    """
    return df.repartition(4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def with_next(df: DataFrame, keys: Sequence[str], order: dict[str, Column], chunk: Column, out: str = "next") -> DataFrame:
    """Add the following row's ``order`` values within ``keys`` as the struct ``out``; NULL on the last row.

    ``chunk`` cuts each group into ranges that follow ``order``, an hour of the event time for instance.  A
    window looks within a chunk only; where a chunk ends, the first row of the next one stands in as an
    extra row.  So a group with a third of all rows, or a table without keys, is spread over many tasks: one
    task at most holds a group's chunks, not its rows.  NULL keys form one group.
    """
    rows = df.withColumn("_chunk", chunk).withColumn("_item", F.struct(*[c.alias(name) for name, c in order.items()]))
    firsts = rows.groupBy(*keys, "_chunk").agg(F.min("_item").alias("_first"))
    following = firsts.select(*keys, "_chunk", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_chunk")).alias("_item"), F.lit(True).alias("_extra")) \
        .where(F.col("_item").isNotNull())
    both = rows.withColumn("_extra", F.lit(False)).unionByName(following, allowMissingColumns=True)
    # Among equal rows the extra one comes last; it is greater than all others of its chunk anyway.
    found = both.withColumn(out, F.lead("_item").over(Window.partitionBy(*keys, "_chunk").orderBy("_item", "_extra")))
    return found.where(~F.col("_extra")).select(*df.columns, out)
