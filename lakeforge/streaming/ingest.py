"""Loading delivered log files once each, in batch or as a stream.

Delivered files arrive as records (file_name, delivered_at, body).  Both loads
turn every object element of a parseable JSON array into a typed log row with
its file name, position and the load instant, and record unparsable files in
a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from ..plans.game_logs import LOG_COLUMNS, typed_log_rows, unparsable_files
from ..session import path_exists
from .reader import file_stream

DELIVERY_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("delivered_at", TimestampType()),
    StructField("body", StringType()),
])


def load_instant() -> Column:
    """The current instant truncated to the second (per micro-batch in a stream)."""
    return F.date_trunc("second", F.current_timestamp())


def typed_load(deliveries: DataFrame, load_time: Column | None = None) -> DataFrame:
    rows = typed_log_rows(deliveries).withColumn("load_ltz", load_time if load_time is not None else load_instant())
    return rows.select(*LOG_COLUMNS)


def load_new_files(spark: SparkSession, deliveries: DataFrame, target: str, quarantine: str,
                   load_time: Column | None = None) -> None:
    """Append typed rows of files not loaded before; quarantine unparsable ones.

    Names of finished files are kept beside the target, also of files without
    rows.  Those, and files already present in the target or the quarantine, are
    skipped, so a rerun over the same deliveries adds nothing, also after a
    failure between the writes.
    """
    new, finished = deliveries, f"{target.rstrip('/')}_files"
    if path_exists(spark, finished):
        new = new.join(spark.read.parquet(finished), "file_name", "left_anti")
    if path_exists(spark, target):
        done = spark.read.parquet(target).select(F.col("log_file_name").alias("file_name")).distinct()
        new = new.join(done, "file_name", "left_anti")
    if path_exists(spark, quarantine):
        new = new.join(spark.read.parquet(quarantine).select("file_name"), "file_name", "left_anti")
    new = new.persist()
    try:
        typed_load(new, load_time).write.mode("append").parquet(target)
        unparsable_files(new).withColumn("reason", F.lit("unparsable")) \
            .write.mode("append").parquet(quarantine)
        new.select("file_name").write.mode("append").parquet(finished)
    finally:
        new.unpersist()


def ingest_stream(spark: SparkSession, landing: str, target: str, quarantine: str, checkpoint: str,
                  available_now: bool = False, interval: str = "5 minutes",
                  max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Continuously load delivery records arriving in ``landing`` (Parquet) into ``target``.

    The file sink commits each micro-batch in its own log, so a restart or a
    replayed batch never writes a file's rows twice; a trigger with no new
    files runs no batch.  Returns the row query and the quarantine query.
    """
    reader = file_stream(spark, DELIVERY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    src = reader.parquet(landing)

    def start(df: DataFrame, path: str, name: str) -> StreamingQuery:
        w = df.writeStream.format("parquet").option("path", path) \
            .option("checkpointLocation", f"{checkpoint}/{name}")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
        return w.start()

    rows = start(typed_load(src), target, "rows")
    bad = start(unparsable_files(src).withColumn("reason", F.lit("unparsable")), quarantine, "quarantine")
    return [rows, bad]


def changes_stream(spark: SparkSession, table: str, schema: StructType, delivery: str, checkpoint: str,
                   available_now: bool = True, interval: str = "5 minutes") -> StreamingQuery:
    """Deliver the rows appended to an append-only Parquet table since this consumer last ran.

    One checkpoint per consumer keeps its position; the file sink makes each
    row arrive exactly once across runs, restarts and replays.
    """
    src = file_stream(spark, schema).parquet(table)
    w = src.writeStream.format("parquet").option("path", delivery).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


class StrictLoadError(RuntimeError):
    """Raised when a strict load finds files that would break it; nothing is appended."""


def strict_load(spark: SparkSession, deliveries: DataFrame, target: str, quarantine: str) -> None:
    """Load all files only if every file passes validation.

    Failing files (with their first reason) are written to ``quarantine`` and
    the load stops before appending anything to ``target``.  Only this load's
    failures count, so a corrected file passes; loaded files are skipped.
    """
    from ..plans.game_logs import strict_validation
    if path_exists(spark, target):
        done = spark.read.parquet(target).select(F.col("log_file_name").alias("file_name"))
        deliveries = deliveries.join(done, "file_name", "left_anti")
    failing = strict_validation(deliveries)
    n = failing.count()
    failing.write.mode("append").parquet(quarantine)
    if n:
        raise StrictLoadError(f"{n} delivered files fail validation; see {quarantine}")
    typed_load(deliveries).write.mode("append").parquet(target)
