"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.session import fresh_location


_notes: list[list[str]] = []  # one list for each open `tables_made`


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Later steps start from the files, so a lost executor costs a re-read
    instead of a recomputation, and a plan that uses the result twice runs it once.
    """
    spark = df.sparkSession
    path = fresh_location(spark, name)
    for made in _notes:
        made.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_in_buckets(df: DataFrame, name: str, key: str) -> DataFrame:
    """Write ``df`` as ``stored`` does, dealt to buckets by ``key``, so that a join on ``key`` alone leaves its rows where they are.

    A task writes one file for each bucket that it has rows of, so ``key`` should be the same for many neighbouring rows.
    """
    spark = df.sparkSession
    path = fresh_location(spark, name)
    for made in _notes:
        made.append(path)
    table = f"{name}_{uuid4().hex}"
    df.write.option("compression", "zstd").option("path", path).bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).saveAsTable(table)
    found = spark.table(table)
    # The files stay; only their entry in the catalog goes.
    spark.sql(f"DROP TABLE {table}")
    return found


@contextmanager
def tables_made() -> Iterator[list[str]]:
    """The folders that ``stored`` writes within the block."""
    made: list[str] = []
    _notes.append(made)
    try:
        yield made
    finally:
        _notes.remove(made)


def delete_tables(spark: SparkSession, made: list[str]) -> None:
    """Delete folders noted by ``tables_made``; whatever was read from them must be written elsewhere by now."""
    for path in made:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    made.clear()


def under_own_names(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with columns named by their place, and the new name of each, so that none clashes with a column added later."""
    names = {name: f"_c{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


MOST_SENT = 2_000_000


def sent_if_few(table: DataFrame) -> DataFrame:
    """Send a stored table of numbers to all tasks if it has ``MOST_SENT`` values at most (16 MB).

    A larger one is left to a shuffled join, with the same result.
    """
    return F.broadcast(table) if table.count() * len(table.columns) <= MOST_SENT else table
