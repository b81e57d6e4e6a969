"""Ordered string aggregation that stays parallel for very large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_listagg(df: DataFrame, keys: Sequence[str], value: Column, order: Column,
                    sep: str, out: str, chunk: Column | None = None,
                    count_col: str | None = None) -> DataFrame:
    """Join each group's ``value`` texts in ``order`` with ``sep``.

    With ``chunk`` (a column that orders consistently with ``order``) the join
    runs in two levels: each (group, chunk) is joined in parallel first, then
    the chunk texts are joined in chunk order.  A group holding a large share
    of the rows is thereby spread over many tasks instead of one.
    """
    v = value.alias("_v")
    o = order.alias("_o")
    if chunk is None:
        g = df.groupBy(*keys).agg(
            F.sort_array(F.collect_list(F.struct(o, v))).alias("_items"))
        res = g.select(*keys, F.array_join(F.transform("_items", lambda s: s["_v"]), sep).alias(out),
                       F.size("_items").cast("bigint").alias("_cnt"))
    else:
        first = df.groupBy(*keys, chunk.alias("_chunk")).agg(
            F.sort_array(F.collect_list(F.struct(o, v))).alias("_items"))
        first = first.select(*keys, "_chunk",
                             F.array_join(F.transform("_items", lambda s: s["_v"]), sep).alias("_part"),
                             F.size("_items").cast("bigint").alias("_n"))
        res = first.groupBy(*keys).agg(
            F.sort_array(F.collect_list(F.struct("_chunk", "_part"))).alias("_parts"),
            F.sum("_n").alias("_cnt"))
        res = res.select(*keys, F.array_join(F.transform("_parts", lambda s: s["_part"]), sep).alias(out),
                         "_cnt")
    if count_col:
        return res.withColumnRenamed("_cnt", count_col)
    return res.drop("_cnt")
