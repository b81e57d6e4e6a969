"""Keeping the enhanced log table current with an insert-only streaming merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..plans.game_logs import ENHANCED_COLUMNS, MERGE_KEY, enhanced_table
from ..session import path_exists
from .reader import file_stream

PARTITION_COLUMN = "event_date"


def merge_batch(spark: SparkSession, batch: DataFrame, locations: DataFrame, target: str) -> None:
    """Enrich one batch of log rows and append those whose merge key is new.

    Within the batch, rows sharing a key keep the earliest load (then file,
    row and range start).  The target is partitioned by event date and only
    the dates present in the batch are read for the anti join, so the cost of
    a batch does not grow with the table.  Appending is idempotent: replaying
    a batch finds its keys present and adds nothing.
    """
    enriched = enhanced_table(batch, locations).withColumn(PARTITION_COLUMN, F.to_date("game_event_utc")).persist()
    try:
        dates = [r[0] for r in enriched.select(PARTITION_COLUMN).distinct().collect()]
        if not dates:
            return
        new = enriched
        if path_exists(spark, target):
            existing = spark.read.parquet(target).where(F.col(PARTITION_COLUMN).isin(dates)) \
                .select(*MERGE_KEY, PARTITION_COLUMN)
            cond = enriched[PARTITION_COLUMN] == existing[PARTITION_COLUMN]
            for k in MERGE_KEY:
                cond = cond & enriched[k].eqNullSafe(existing[k])
            new = enriched.join(existing, cond, "left_anti")
        # Each date's rows are brought together, so that a batch adds a few files a date and not one from every task.
        new.hint("rebalance", PARTITION_COLUMN).write.mode("append").partitionBy(PARTITION_COLUMN).parquet(target)
    finally:
        enriched.unpersist()


def merge_stream(spark: SparkSession, source: str, schema: StructType, locations: DataFrame, target: str,
                 checkpoint: str, available_now: bool = False, interval: str = "5 minutes",
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run ``merge_batch`` over rows appended to the typed log table at ``source``.

    Triggers at most every ``interval`` and only when new rows exist; the
    checkpoint keeps the stream position across restarts.
    """
    reader = file_stream(spark, schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    w = stream.writeStream.foreachBatch(lambda df, _id: merge_batch(spark, df, locations, target)) \
        .option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def read_enhanced(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*ENHANCED_COLUMNS)
