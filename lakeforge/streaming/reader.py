"""Streams over files that land in a folder."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# By default a file dated a week before the newest one is skipped; no delivery may be lost to its date.
OLDEST_FILE = "36500d"


def file_stream(spark: SparkSession, schema: StructType) -> DataStreamReader:
    """Reader of every file in a folder once, however old its time stamp is."""
    return spark.readStream.schema(schema).option("maxFileAge", OLDEST_FILE)
