"""What each of several filters removes, in every order in which they can be applied.

Which documents are left depends only on the set of filters already applied, not on their order.  So the
audit counts documents on the edges of the lattice of these sets: one edge for each set and next filter.
The number of orders that reach an edge from the start and leave it for the end weighs its removals for
the Shapley value, and a single order's steps are read from the edges along its path.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.llm.storage import stored
from lakeforge.sources.tables import table_path

SPACE = r"[\x20\x09-\x0D]+"


def paths_through(n: int) -> dict[tuple[int, int], int]:
    """How many of the orders of ``n`` filters pass each edge: (bits of the filters applied, next filter)."""
    full = (1 << n) - 1
    reaching, leaving = {0: 1}, {full: 1}
    for state in range(1, full + 1):
        reaching[state] = sum(reaching[state ^ 1 << i] for i in range(n) if state >> i & 1)
    for state in range(full - 1, -1, -1):
        leaving[state] = sum(leaving[state | 1 << i] for i in range(n) if not state >> i & 1)
    return {(state, i): reaching[state] * leaving[state | 1 << i] for state in range(full + 1) for i in range(n) if not state >> i & 1}


def audit_filters(docs: DataFrame, failures: dict[str, Column], part: Column, losses: dict[str, Column]) -> DataFrame:
    """Counts for each part, order of the filters and step.

    ``failures`` names each filter (eight at most, as orders multiply) by a letter and says when a row fails
    it; ``losses`` names conditions whose rows are counted where they are removed.  Null conditions are false
    and a null part is an empty text.  Equal rows count each.  A part has all its rows, zeros included; no rows give none.
    """
    letters = list(failures)
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures.values())), F.lit(0))
    by_failures = docs.select(F.coalesce(part, F.lit("")).alias("part"), failed.alias("failed"), *[c.alias(k) for k, c in losses.items()]) \
        .groupBy("part", "failed").agg(F.count(F.lit(1)).alias("n"), *[F.count_if(k).alias(k) for k in losses])
    through = paths_through(len(letters))
    edges = F.array(*[F.struct(F.lit(state).alias("applied"), F.lit(1 << i).alias("next"), F.lit(paths).alias("paths")) for (state, i), paths in through.items()])
    at_edge = by_failures.select("*", F.inline(edges))
    fails, arrives = F.col("failed").bitwiseAND(F.col("next")) != 0, F.col("failed").bitwiseAND(F.col("applied")) == 0

    def total(condition: Column, what: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(what)).otherwise(0))

    counted = at_edge.groupBy("part", "applied", "next", "paths").agg(
        total(arrives & ~fails).alias("kept"), total(arrives & fails).alias("removed"), total(~arrives & fails).alias("redundant"),
        total(F.col("failed") == F.col("next")).alias("unique_fails"), *[total(arrives & fails, k).alias(k) for k in losses])
    valued = counted.withColumn("shapley", F.sum(F.col("removed") * F.col("paths")).over(Window.partitionBy("part", "next")))
    steps = [("".join(letters[i] for i in order), step + 1, sum(1 << i for i in order[:step]), 1 << order[step])
             for order in permutations(range(len(letters))) for step in range(len(letters))]
    # One row for each order and step, whatever the number of documents.
    order_steps = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, applied int, next int")
    return valued.join(F.broadcast(order_steps), ["applied", "next"]) \
        .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *losses, "shapley")


def text_failures(text: Column) -> Column:
    """Which filters on the text alone a document fails: too short, repetitive, shouting, or with markup signs."""
    words = F.array_remove(F.split(text, SPACE), "")
    counts = F.element_at(F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("words"), F.size(F.array_distinct(w)).alias("distinct"))), 1)
    return F.element_at(F.transform(F.array(counts), lambda c: F.struct(
        (c["words"] < 50).alias("short"), (100 * c["distinct"].cast("long") < 65 * c["words"].cast("long")).alias("repetitive"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 5 * F.length(text).cast("long")).alias("shouting"),
        text.rlike("[#$%&*|]").alias("markup"))), 1)


def with_copies(rows: DataFrame, id_col: str, digest_col: str) -> DataFrame:
    """Add ``copy`` (in place of any such column): true where a row with a smaller id has the same digest.

    Each digest's smallest id is looked up by the id, not the digest, so a text with very many copies
    does not gather in one task.  A row without an id is no copy.
    """
    firsts = rows.groupBy(digest_col).agg(F.min(id_col).alias(id_col)).withColumn("_first", F.lit(True))
    return rows.join(firsts, [id_col, digest_col], "left").withColumn("copy", F.col("_first").isNull() & F.col(id_col).isNotNull()).drop("_first")


def audited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Five filters on all documents, audited for each source, with the good and toxic documents lost."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(table_path(folder, "documents"))
    rows = stored(docs.select("doc_id", "source", F.unhex(F.sha2(text, 256)).alias("digest"), text_failures(text).alias("fails")), "filter_failures")
    labels = spark.read.parquet(table_path(folder, "labels")).groupBy("doc_id") \
        .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failures = {"A": F.col("fails.short"), "B": F.col("fails.repetitive"), "C": F.col("fails.shouting"), "D": F.col("fails.markup"), "E": F.col("copy")}
    return audit_filters(with_copies(rows, "doc_id", "digest").join(labels, "doc_id", "left"), failures, F.col("source"),
                         {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
