"""Dense, ordered id assignment without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .changes import rewrite_table


def assign_ids(df: DataFrame, order_col: str, id_col: str, start: int = 1, step: int = 1,
               offset: int = 0, ranges: int | None = None, existing: DataFrame | None = None) -> DataFrame:
    """Give every row id = start + step * (offset + rank - 1), rank by ``order_col``.

    ``order_col`` must be unique and not NULL.  A global ``row_number`` would send every row
    through one task; instead rows are dealt to ``ranges`` ranges of the key that hold about as many rows each
    (four per shuffle partition by default), sorted and numbered there, and shifted by the count of all
    earlier ranges.  The numbered rows are stored once.  ``existing`` is a table that already has ids in
    ``id_col``: the new ones go on after its greatest.
    """
    if ranges is None:
        ranges = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if existing is not None:
        last = existing.agg(F.max(id_col)).first()[0]
        offset += 0 if last is None else max(0, (last - start) // step + 1)
    # The lower 33 bits of the growing id are the row's place in its partition.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    dealt = df.repartitionByRange(ranges, order_col).sortWithinPartitions(order_col)
    placed = rewrite_table(dealt.select("*", F.spark_partition_id().alias("_range"), place.alias("_place")), "numbered_rows")
    counts = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # `before` has one row per range.
    return placed.join(F.broadcast(before), "_range").withColumn(
        id_col, (F.lit(start) + F.lit(step) * (F.lit(offset) + F.col("_before") + F.col("_place"))).cast("bigint")).drop("_range", "_place", "_before")
