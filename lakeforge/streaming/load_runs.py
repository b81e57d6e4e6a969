"""Loads of log files in numbered runs, with a register of what became of each file.

A run writes each of its tables to a folder of its own, ``<home>/<table>/load_run=<n>``, and enters its files
in the register last.  Only runs in the register are read, so a run that was stopped half-way changes nothing,
and its files are taken by the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import documents as doc
from ..operators.changes import rewrite_table
from ..plans.game_logs import LOG_COLUMNS, typed_log_rows
from ..session import matching_paths
from .ingest import load_instant

RUN = "load_run"
REGISTER_SCHEMA = "file_name string, status string, rows_loaded bigint"
LOADED, REJECTED = "loaded", "rejected"


def _numbers(paths: list[str]) -> list[int]:
    return [int(part.removeprefix(f"{RUN}=")) for path in paths for part in path.split("/") if part.startswith(f"{RUN}=")]


def finished_runs(spark: SparkSession, home: str) -> list[int]:
    """Numbers of the runs whose files are in the register."""
    return sorted(_numbers(matching_paths(spark, f"{home}/register/{RUN}=*/_SUCCESS")))


def run_folder(home: str, table: str, run: int) -> str:
    return f"{home}/{table}/{RUN}={run}"


def read_runs(spark: SparkSession, home: str, table: str, schema: str) -> DataFrame:
    """Rows that finished runs wrote to ``table``, with their run number."""
    runs = finished_runs(spark, home)
    typed = f"{schema}, {RUN} int"
    if not runs:
        return spark.createDataFrame([], typed)
    return spark.read.schema(typed).parquet(f"{home}/{table}").where(F.col(RUN).isin(runs))


def load_new_run(spark: SparkSession, deliveries: DataFrame, home: str, load_time: Column | None = None,
                 derive: Callable[[int], None] | None = None) -> int | None:
    """Load the files that no earlier run has loaded, and return the run's number, or None if there was nothing to enter.

    Files that do not parse are entered as rejected, kept in ``quarantine`` and tried again in every run, so one
    that is delivered again in good order gets in.  ``load_time`` may use the columns of ``deliveries``; the default
    is now.  ``derive`` writes further tables from the run's rows before the run counts.
    """
    register = read_runs(spark, home, "register", REGISTER_SCHEMA)
    if finished_runs(spark, home):
        # Names alone are compared with the register; bodies are read for new files only.
        new = deliveries.select("file_name").join(register.where(F.col("status") == LOADED).select("file_name"), "file_name", "left_anti")
        deliveries = deliveries.join(new, "file_name", "left_semi")
    objects = F.element_at(F.transform(F.array(doc.array_elements(doc.parse_document("body"))), lambda elements: F.when(
        elements.isNotNull(), F.size(F.filter(elements, doc.is_object)))), 1)
    rejected_before = register.where(F.col("status") == REJECTED).select("file_name", F.lit(True).alias("_known"))
    judged = deliveries.select("file_name", objects.alias("_rows")).join(rejected_before, "file_name", "left") \
        .where(F.col("_rows").isNotNull() | F.col("_known").isNull())
    entries = rewrite_table(judged.select("file_name", F.when(F.col("_rows").isNull(), REJECTED).otherwise(LOADED).alias("status"),
                                          F.coalesce("_rows", F.lit(0)).cast("bigint").alias("rows_loaded")), "load_entries")
    if entries.isEmpty():
        return None
    run = max([0, *_numbers(matching_paths(spark, f"{home}/*/{RUN}=*"))]) + 1
    rows = typed_log_rows(deliveries, carry=[c for c in deliveries.columns if c not in ("file_name", "body")])
    rows.withColumn("load_ltz", load_instant() if load_time is None else load_time).select(*LOG_COLUMNS).write.parquet(run_folder(home, "logs", run))
    deliveries.join(entries.where(F.col("status") == REJECTED), "file_name", "left_semi").write.parquet(run_folder(home, "quarantine", run))
    if derive:
        derive(run)
    entries.write.parquet(run_folder(home, "register", run))
    return run


def file_states(spark: SparkSession, home: str) -> DataFrame:
    """Each delivered file's status, the run that loaded it (NULL when rejected) and the rows it gave."""
    entries = read_runs(spark, home, "register", REGISTER_SCHEMA)
    states = entries.groupBy("file_name").agg(F.max(F.when(F.col("status") == LOADED, F.col(RUN))).alias(RUN), F.max("rows_loaded").alias("rows_loaded"))
    return states.select("file_name", F.when(F.col(RUN).isNull(), REJECTED).otherwise(LOADED).alias("status"), RUN, "rows_loaded")
