"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, target: Column, limit: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """At most ``limit`` labelled texts, as ``text`` and ``label``, the same ones on every run.

    ``target`` is computed from ``labels``; rows where it or the id is null teach nothing.  Of several
    labels for one id the highest holds; of several texts for one id the longest.
    """
    rated = labels.select(F.col(id_col).alias("_id"), target.cast("int").alias("label")).dropna() \
        .groupBy("_id").agg(F.max("label").alias("label"))
    chosen = rated.orderBy(F.xxhash64("_id"), "_id").limit(limit)
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # `chosen` has `limit` rows of two numbers at most, so it is sent to where the texts are.
    found = texts.join(F.broadcast(chosen), "_id")
    return found.groupBy("_id").agg(F.max_by("text", F.length("text")).alias("text"), F.max("label").alias("label")).select("text", "label")
