"""From raw documents to sharded training data, one stage after another.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the other tables.  What it returns is written as Parquet and read again before the next
stage starts, so a failed run can go on from the last finished stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from lakeforge.llm.decontamination import decontamination_stage
from lakeforge.llm.mixing import mix_stage
from lakeforge.llm.quality import quality_stage
from lakeforge.llm.set_join import deduplication_stage
from lakeforge.llm.sharding import shard_stage
from lakeforge.llm.storage import delete_tables, tables_made
from lakeforge.session import fresh_location
from lakeforge.sources.tables import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_left: list[str] = []  # intermediate tables of the stage that ran last


def tidy(stage: Stage) -> Stage:
    """Let a stage delete the intermediate tables of the one before, whose result is written by then."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        delete_tables(spark, _left)
        with tables_made() as made:
            kept = stage(spark, docs, folder)
        _left.extend(made)
        return kept
    return run_stage


STAGES = [
    ("quality", tidy(quality_stage)),
    ("near duplicates", tidy(deduplication_stage)),
    ("decontamination", tidy(decontamination_stage)),
    ("mixing", tidy(mix_stage)),
    ("sharding", tidy(shard_stage)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = fresh_location(spark, f"corpus_{name.replace(' ', '_')}")
        stage(spark, docs, sf_dir).write.option("compression", "zstd").parquet(path)
        docs = spark.read.parquet(path)
    delete_tables(spark, _left)
    return docs
