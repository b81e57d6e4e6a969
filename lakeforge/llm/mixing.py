"""Mixing sources to target weights along a training curriculum.

Every source has a weight that changes over the run.  Its integral is the number
of words the source must deliver by each moment; inverting it tells when a
document's words are due.  Documents are then sorted by that position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.llm.storage import stored, under_own_names
from lakeforge.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
BINS = 4096
REPEATS = 3
TILT = 0.5


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: int = REPEATS) -> DataFrame:
    """Words each source gives to the mix: ``target``, and ``tilt`` of its weight over the run.

    ``sizes`` has one row per source: ``source`` and ``source_size``.  Sources in code-point
    order, null last, take the weights in turn and share all words.  No target exceeds
    ``repeats`` times its source; what is over goes to the others by weight.  The first source
    is favoured early in the run, the last one late.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = sizes.withColumn("_rank", F.row_number().over(ordered)).withColumn(
        "_weight", F.element_at(F.array(*[F.lit(w) for w in weights]), ((F.col("_rank") - 1) % len(weights) + 1).cast("int")))
    # Sources fill up in the order of limit over weight; the level at the first one that stays open holds for all later ones.
    limit = F.col("source_size") * repeats
    fill = Window.orderBy(limit / F.col("_weight"), "_rank")
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) \
        / F.sum("_weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn("_level", level).withColumn("_open", limit / F.col("_weight") >= F.col("_level"))
    common = F.min(F.when(F.col("_open"), F.struct(limit / F.col("_weight"), F.col("_rank"), F.col("_level").alias("level")))).over(everything)["level"]
    last = F.greatest(F.max("_rank").over(everything) - 1, F.lit(1))
    return levels.select("source", "source_size",
                         F.when(F.col("_open"), F.col("_weight") * common).otherwise(limit).cast("double").alias("target"),
                         (F.lit(TILT) * (2 * (F.col("_rank") - 1) / last - 1)).alias("tilt"))


def due(share: Column, tilt: Column) -> Column:
    """Moment (0 to 1) by which ``share`` of a source's words are due.

    The weight is 1 + tilt * (2t - 1), its integral (1 - tilt) t + tilt t^2; this solves it for t.
    """
    return F.when(share <= 0, 0.0).otherwise(2 * share / ((1 - tilt) + F.sqrt((1 - tilt) * (1 - tilt) + 4 * tilt * share)))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        carry: list[str] | None = None) -> DataFrame:
    """Words taken from every document, and when they are due.

    One row per row of ``docs``: the columns in ``carry`` (as given), ``_size``, ``source_size``,
    ``target``, ``taken`` and ``positions``, one per copy.  A source is read over and over in a
    fixed random order until its target is met, so only the document where it ends is cut.
    Null texts have size 0, are never taken and have no position; null is a source of its own;
    equal rows are told apart at random.  No rows give no rows.
    """
    carry = carry or [id_col]
    name = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("null"))
    rows = docs.select(F.struct(*carry).alias("_row"), F.col(source_col).alias("source"), name.alias("_name"), word_count(text_col).alias("_size"),
                       F.xxhash64(id_col, text_col).alias("_hash"))
    rows = rows.withColumn("_bin", F.shiftrightunsigned("_hash", 52))
    bins = stored(rows.groupBy("source", "_name", "_bin").agg(F.sum("_size").alias("_words")), "mix_bins")
    targets = source_targets(bins.groupBy("source").agg(F.sum("_words").alias("source_size")))
    targets = targets.withColumn("_name", F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))).drop("source")
    earlier = Window.partitionBy("_name").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = bins.select("_name", "_bin", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_start")).join(targets, "_name")
    inside = Window.partitionBy("_name", "_bin").orderBy("_hash", "_size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.drop("source").withColumn("_inside", F.coalesce(F.sum("_size").over(inside), F.lit(0))) \
        .join(starts, ["_name", "_bin"]).withColumn("_before", F.col("_start") + F.col("_inside"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round("target").cast("long") - passes * F.col("source_size")
    part = F.greatest(F.least(rest - F.col("_before"), F.col("_size")), F.lit(0))
    counted = placed.withColumn("_passes", passes).withColumn("_part", part) \
        .withColumn("taken", F.col("_passes") * F.col("_size") + F.col("_part"))
    copies = F.when(F.col("_size") > 0, F.col("_passes") + (F.col("_part") > 0).cast("long")).otherwise(0)
    moments = F.transform(F.filter(F.sequence(F.lit(0), F.lit(REPEATS)), lambda k: k < copies),
                          lambda k: due((k * F.col("source_size") + F.col("_before")) / F.col("target"), F.col("tilt")))
    return counted.select("_row.*", "_size", "source_size", "target", "taken", moments.alias("positions"), "_part")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the words that the mix takes of each, in training order."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    out = mix(docs).withColumnRenamed("_size", "size").drop("_part")
    return out.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def mix_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, one row per copy that the mix takes.

    Rows stay whole: the one document of a source where its target ends is taken if at least half of it is due.
    Null and empty texts are never taken, a null source is one of its own, and no documents give none.
    """
    plain, name = under_own_names(docs)
    taken = mix(plain, name["doc_id"], name["text"], name["source"], carry=[*name.values()])
    whole = F.when(F.col("_part") * 2 < F.col("_size"), F.filter("positions", lambda p, i: i < F.floor(F.col("taken") / F.col("_size")))).otherwise(F.col("positions"))
    copies = taken.select(*name.values(), F.explode(whole).alias("_position"))
    return copies.orderBy("_position").drop("_position").toDF(*docs.columns)
