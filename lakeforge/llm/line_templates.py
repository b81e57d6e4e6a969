"""Line deduplication by log templates.

Lines are parsed by a tree of fixed depth: first by their number of words, then by
their leading words.  A leaf holds any number of templates, told apart by the words that
are frequent at their places; places whose words vary are left open.  A template that
recurs across documents is dropped from all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.storage import sent_if_few, stored, stored_in_buckets
from lakeforge.sources.tables import table_path

DEPTH = 3
WILDCARD = "<*>"
BLANKS = r"[\x20\x09-\x0D]+"
BLANK = " \t\n\x0b\f\r"
BLOCK_BITS = 10  # neighbouring rows kept together, as a power of two
VARIABLE = "[0-9]"


def tokens_of(line: Column) -> Column:
    return F.filter(F.split(line, BLANKS), lambda w: w != "")


def masked(word: Column) -> Column:
    """Words with digits (dates, counts, ids) never tell templates apart."""
    return F.when(word.rlike(VARIABLE), F.lit(WILDCARD)).otherwise(word)


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = 3,
                         common: float = 0.5, alike: float = 0.8) -> DataFrame:
    """Every row of ``docs`` with its text freed of lines whose template recurs.

    Returns ``id_col``, ``text``, ``n_lines`` and ``n_dropped``.  Lines are of one template if they share a
    leaf and their most frequent words there, in at least ``alike`` of all places.  So are lines that agree
    in as many places with the words that more than ``common`` of the leaf's lines have, or with the most
    frequent line of a template that recurs.  A template recurs if its lines stand in ``min_documents`` rows
    or more.  Blank lines stay.  A null text stays null with no lines; rows with equal ids are separate
    documents; no rows give no rows.
    """
    block = F.shiftright("_row", BLOCK_BITS)
    rows = stored_in_buckets(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.monotonically_increasing_id().alias("_row"))
                             .withColumn("_block", block), "template_rows", "_block")
    line = rows.select("_row", F.posexplode(F.split("_text", "\n", -1)).alias("_place", "_line")).where(F.trim("_line") != "")
    bare = F.btrim("_line", F.lit(BLANK))
    head = F.transform(F.slice(F.split(bare, BLANKS, DEPTH + 1), 1, DEPTH), masked)
    leaf = F.xxhash64(F.regexp_count(bare, F.lit(BLANKS)), head)
    # A leaf seen in one document only, or in too few lines, cannot recur; its lines go no further.
    leaves = line.select("_row", leaf.alias("_leaf")).groupBy("_leaf").agg(F.min("_row").alias("_a"), F.max("_row").alias("_b"), F.count(F.lit(1)).alias("_n")) \
        .where((F.col("_a") != F.col("_b")) & (F.col("_n") >= min_documents)).select("_leaf")
    leaves = sent_if_few(stored(leaves, "template_leaves"))
    words = F.transform(tokens_of(F.col("_line")), lambda w: F.xxhash64(masked(w)))
    shared = stored(line.withColumn("_leaf", leaf).join(leaves, "_leaf", "left_semi").select("_leaf", "_row", "_place", words.alias("_words"))
                    .withColumn("_kind", F.xxhash64("_leaf", "_words")), "template_lines")
    # Equal lines are counted once with their number, so a line copied everywhere is one row from here on.
    kinds = stored(shared.groupBy("_leaf", "_kind", "_words").agg(F.count(F.lit(1)).alias("_n")), "template_kinds")
    lines = shared.select("_kind", "_row", "_place")

    # The leading words are the same in all lines of a leaf, so only later places are counted.
    size = F.size("_words")
    places = kinds.where(size > DEPTH).select("_leaf", "_kind", "_n", size.alias("_size"), F.posexplode(F.slice("_words", DEPTH + 1, size)).alias("_at", "_word"))
    votes = stored(places.groupBy("_leaf", "_at", "_word").agg(F.sum("_n").alias("_votes")).where("_votes > 1"), "template_votes")
    total = kinds.groupBy("_leaf").agg(F.sum("_n").alias("_all"))
    usual = votes.join(total, "_leaf").where(F.col("_votes") > F.col("_all") * common) \
        .groupBy("_leaf").agg(F.map_from_entries(F.collect_list(F.struct("_at", "_word"))).alias("_usual"))
    agree = F.size(F.filter(F.transform(F.slice("_words", DEPTH + 1, F.greatest(size, F.lit(1))), lambda w, i: F.try_element_at("_usual", i) == w), lambda same: same))
    whole = kinds.join(usual, "_leaf", "left").where(F.least(size, F.lit(DEPTH)) + F.when(F.col("_usual").isNull(), 0).otherwise(agree) >= size * alike) \
        .select("_kind", F.xxhash64("_leaf").alias("_name"), F.lit(False).alias("_own"))

    # A word of fewer lines than a template needs is open in each; the other words rank by their number.
    needed = F.greatest(F.ceil(F.col("_size") * alike).cast("int") - DEPTH, F.lit(0))
    ranked = places.join(votes.where(F.col("_votes") >= min_documents), ["_leaf", "_at", "_word"]).groupBy("_leaf", "_kind", "_size") \
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("_votes")).alias("_rank"), "_at", "_word"))).alias("_ranked")).where(F.size("_ranked") >= needed)
    top = F.array_sort(F.transform(F.slice("_ranked", 1, needed), lambda w: F.struct(w["_at"], w["_word"])))
    split = ranked.select("_kind", F.xxhash64("_leaf", "_size", top).alias("_name"), F.lit(True).alias("_own"))
    named = stored(whole.unionAll(split), "template_names")
    recurring = lines.join(named, "_kind").groupBy("_name").agg(F.countDistinct("_row").alias("_documents")).where(F.col("_documents") >= min_documents)
    found = stored(named.join(recurring, "_name", "left").select("_kind", "_name", "_own", F.col("_documents").isNotNull().alias("_recurs")), "template_recurring")

    # A line with a frequent word in an open place, or a changed one elsewhere, may still follow a template of its leaf.
    examples = kinds.join(found.where("_own AND _recurs"), "_kind").groupBy("_leaf", "_name").agg(F.max(F.struct("_n", "_words"))["_words"].alias("_example"))
    left = found.groupBy("_kind").agg(F.max("_recurs").alias("_recurs")).where("NOT _recurs").select("_kind")
    same = F.size(F.filter(F.zip_with("_words", "_example", lambda a, b: a == b), lambda same: same))
    followers = kinds.join(left, "_kind").join(examples, "_leaf").where(same >= size * alike).select("_kind")
    gone = stored(found.where("_recurs").select("_kind").unionAll(followers).distinct(), "template_kinds_dropped")
    dropped = lines.join(gone, "_kind", "left_semi").groupBy("_row").agg(F.collect_set("_place").alias("_places"))
    drops = stored(dropped.select(block.alias("_near"), F.col("_row").alias("_from"), "_places"), "template_drops")
    # Texts stay in their buckets and the few numbers come to them.  An equality of rows would make Spark deal the texts out again.
    out = rows.join(drops.hint("shuffle_hash"), (F.col("_block") == F.col("_near")) & F.col("_row").between(F.col("_from"), F.col("_from")), "left")
    gone = F.coalesce("_places", F.array().cast("array<int>"))
    pieces = F.split("_text", "\n", -1)
    kept = F.when(F.size(gone) == 0, F.col("_text")).otherwise(
        F.array_join(F.filter(pieces, lambda x, i: ~F.array_contains(gone, i)), "\n"))
    return out.select(F.col("_id").alias(id_col), kept.alias("text"), F.coalesce(F.size(pieces), F.lit(0)).alias("n_lines"),
                      F.size(gone).alias("n_dropped"))


def documents_without_templates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents freed of lines whose template recurs across documents."""
    return drop_recurring_lines(spark.read.parquet(table_path(folder, "documents")))
