"""Join strategies that Catalyst does not pick by itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket_ranges(ranges: DataFrame, lo: str, hi: str, width: int,
                  bucket_col: str = "_bucket") -> DataFrame:
    """Copy each inclusive integer range [lo, hi] to every ``width``-sized bucket it spans."""
    return ranges.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi))) \
        .withColumn(bucket_col, F.explode(F.sequence(
            F.floor(F.col(lo) / width).cast("bigint"),
            F.floor(F.col(hi) / width).cast("bigint"))))


def range_join(points: DataFrame, ranges: DataFrame, point: str, lo: str, hi: str,
               width: int = 65536, how: str = "inner") -> DataFrame:
    """Join each point to every range with lo <= point <= hi.

    Both sides get a coarse bucket key, so the plan is an equi-join (hash join)
    followed by a range filter instead of a nested loop.  A range spanning
    several buckets is copied to each, so no match is lost; overlapping ranges
    give one row each.  Spark sends the ranges to all tasks or shuffles both sides on the
    bucket, by their size in bytes.
    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    b = "_bucket"
    bucketed = bucket_ranges(ranges, lo, hi, width, b)
    keyed = points.withColumn(b, F.floor(F.col(point) / width).cast("bigint"))
    cond: Column = (keyed[b] == bucketed[b]) & (keyed[point] >= bucketed[lo]) & (keyed[point] <= bucketed[hi])
    joined = keyed.join(bucketed, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.drop(b)
    return joined.drop(keyed[b]).drop(bucketed[b])
