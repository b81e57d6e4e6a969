"""Set-similarity join of documents over word shingles.

Rare shingles come first in every set; two sets as alike as asked share some of the
first ones.  Lists of the sets under each such shingle are kept in blocks with bounds on
size and position, and a set skips the blocks that cannot hold a partner.  What one set's
comparison has shown is used for the sets like it: a set that already hangs together
with a block's sets is not compared with them again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.components import components, local_roots
from lakeforge.llm.storage import sent_if_few, stored, under_own_names
from lakeforge.llm.words import shingle_set, word_hashes
from lakeforge.sources.tables import table_path

WIDTH = 5
PERCENT = 80
COMMON = 5  # rare shingles that a set must share before it is looked at
SKETCH_BITS = 18
BLOCK = 256
PROBES = 2048


def text_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words, ends = word_hashes(texts)
    return [shingle_set(words[a:b], width) for a, b in zip(ends, ends[1:])]


def set_id(shingles: np.ndarray) -> int:
    """Sets are told apart by a 64-bit hash of all their shingles."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes()))))


def shingle_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """How often shingles occur in all texts, summed over 2**SKETCH_BITS hash ranges.

    It only orders shingles by rarity: any order gives the same links, a good one gives short lists.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        for batch in batches:
            shingles = np.concatenate([*text_sets(batch["text"], width), np.empty(0, np.uint64)])
            total += np.bincount((shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["slot", "n"])

    # As many rows as the sketch has ranges, whatever the size of the corpus.
    found = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
    out[found["slot"].to_numpy(dtype=np.int64)] = found["n"].to_numpy(dtype=np.int64)
    return out


def compare(probes: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that tie together all probes and block members with enough in common.

    ``probes`` and ``members`` have ``set_id`` and ``block``.  A block with many probes is compared in
    several tasks.  Each task returns one link per set at most, to the smallest it reaches there.
    """
    shares = stored(probes.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / PROBES).cast("int").alias("shares")), "probe_shares")
    asked = probes.join(shares, "block").select("set_id", "block", F.pmod(F.xxhash64("set_id"), F.col("shares")).cast("int").alias("share"), F.lit(True).alias("probe"), F.lit(False).alias("member"))
    held = members.join(shares, "block").select("set_id", "block", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.lit(False).alias("probe"), F.lit(True).alias("member"))
    # A set that asks its own block is sent once, and a cell of one set has nothing to compare.
    cells = stored(asked.unionAll(held).groupBy("set_id", "block", "share").agg(F.max("probe").alias("probe"), F.max("member").alias("member")), "cells")
    several = cells.groupBy("block", "share").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").select("block", "share")
    # Few sets are compared, so where possible their places go to the sets and not the long sets to them.
    cells = sent_if_few(stored(cells.join(several, ["block", "share"], "left_semi"), "compared_sets")).join(sets, "set_id")

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, probe, member = (table[c].to_numpy() for c in ("set_id", "probe", "member"))
        flat = table["shingles"].chunk(0) if table["shingles"].num_chunks else pa.array([], pa.list_(pa.int64()))
        ends = flat.offsets.to_numpy()
        values = flat.values.to_numpy()
        sizes = np.diff(ends)
        inside = np.flatnonzero(member)
        owner = np.repeat(np.arange(len(inside)), sizes[inside])
        tokens = np.concatenate([*[values[ends[i]: ends[i + 1]] for i in inside], np.empty(0, np.int64)])
        order = np.argsort(tokens, kind="stable")
        tokens, owner = tokens[order], owner[order]
        a, b = [], []
        for i in np.flatnonzero(probe):
            own = values[ends[i]: ends[i + 1]]
            first, last = np.searchsorted(tokens, own, side="left"), np.searchsorted(tokens, own, side="right")
            times = last - first
            hits = np.repeat(first - (np.cumsum(times) - times), times) + np.arange(times.sum())
            common = np.bincount(owner[hits], minlength=len(inside))
            alike = np.flatnonzero(100 * common >= percent * (len(own) + sizes[inside] - common))
            a.append(np.full(len(alike), i))
            b.append(inside[alike])
        names, place = np.unique(ids, return_inverse=True)
        a, b = (place[np.concatenate([*x, np.empty(0, np.int64)]).astype(np.int64)] for x in (a, b))
        root = local_roots(a, b, len(names))
        tied = np.flatnonzero(root != np.arange(len(names)))
        return pa.table({"a": pa.array(names[tied], pa.int64()), "b": pa.array(names[root[tied]], pa.int64())})

    return cells.groupBy("block", "share").applyInArrow(link, "a long, b long")


def join_similar_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Every row's shingle count and group: ``id_col``, ``n_shingles``, ``component_id``, ``set_id``.

    Two texts are linked when at least ``percent`` of the distinct ``width``-word shingles of both
    together are common to both; a text of fewer words is one shingle.  ``component_id`` is the smallest
    id reachable over links.  Texts without words, and nulls, have no shingles, no set and no link.
    Rows with equal texts are linked whatever their ids; null ids never name a group unless all are null.
    """
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    order = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(given, width))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, firsts = [], [], []
            for s in text_sets(batch["text"], width):
                sizes.append(len(s))
                names.append(set_id(s) if len(s) else None)
                # A partner has `least` of these shingles, so any `least` - COMMON left out leave COMMON to be found.
                least = -(-percent * len(s) // 100)
                few = len(s) - least + min(COMMON, least)
                rare = np.argsort(order.value[s >> np.uint64(64 - SKETCH_BITS)], kind="stable")[:few]
                firsts.append(s[rare].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["row_hash"], pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                                              pa.array(firsts, pa.list_(pa.int64()))], names=["id", "row_hash", "n_shingles", "set_id", "rare"])

    hashed = given.withColumn("row_hash", F.xxhash64("id", "text"))
    rows = stored(hashed.mapInArrow(index, f"id {kind}, row_hash long, n_shingles long, set_id long, rare array<long>"), "shingled")

    # Lists of the sets that have a rare shingle in common; most shingles stand in one text and end here.
    entries = rows.where("n_shingles > 0").select("set_id", F.col("n_shingles").alias("n"), F.posexplode("rare").alias("at", "shingle"))
    repeated = stored(entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("shingle"), "repeated_shingles")
    lists = stored(entries.join(repeated, "shingle").distinct(), "listed_texts")
    shared = stored(lists.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1"), "shared_shingles")
    # Its smallest partner, too, must be able to have that many in common with it.
    needed = F.greatest(F.least(F.lit(COMMON), F.ceil(F.ceil(F.col("n") * percent / 100) * percent / 100)), F.lit(1))
    lists = stored(lists.join(shared, "shingle"), "lists")
    enough = stored(lists.groupBy("set_id").agg(F.count(F.lit(1)).alias("found"), F.first("n").alias("n")).where(F.col("found") >= needed).select("set_id"), "candidate_sets")
    lists = lists.join(enough, "set_id", "left_semi")

    # A set's home is its most shared rare shingle, so like sets share homes; a long list is several blocks.
    home = lists.groupBy("set_id").agg(F.max(F.struct("sets", "shingle")).alias("home"))
    members = stored(home.select("set_id", F.col("home.shingle").alias("home"), F.xxhash64(
        "home.shingle", F.pmod(F.xxhash64("set_id"), F.ceil(F.col("home.sets") / BLOCK))).alias("block")), "blocks")
    sets = _needed_sets(hashed, rows, members, width)

    # First every set is compared with its own block and one that all sets of its home share, which ties large groups together.
    leading = members.groupBy("home").agg(F.min("block").alias("lead"))
    probes = stored(members.join(leading, "home").select("set_id", F.explode(F.array_distinct(F.array("block", "lead"))).alias("block")), "first_probes")
    links = stored(compare(probes, members, sets, percent), "first_links")
    groups = components(links)

    # Then only sets of different groups are compared, the one of the smaller group with the other's block.
    named = stored(members.join(groups, members["set_id"] == groups["node"], "left").select("set_id", "block", F.coalesce("root", "set_id").alias("root")), "first_groups")
    sizes = named.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    ranked = stored(named.join(sizes, "root").select("set_id", "block", F.struct("size", "root").alias("rank")), "ranks")
    lists = stored(lists.join(ranked, "set_id").select("shingle", "set_id", "n", "at", "rank", "block"), "ranked_lists")
    blocks = stored(lists.groupBy("shingle", "block").agg(F.max("rank").alias("top"), F.min("n").alias("least"), F.max("n").alias("most"),
                                                          F.max(F.col("n") - F.col("at")).alias("left")), "block_bounds")
    partner = F.greatest(F.col("least") * 100, F.col("n") * percent)  # least size of a partner, times 100
    may_hold = (F.col("rank") < F.col("top")) & (F.col("most") * 100 >= F.col("n") * percent) & (F.col("n") * 100 >= F.col("least") * percent) \
        & ((F.least(F.col("n") - F.col("at"), F.col("left")) + COMMON - 1) * (100 + percent) * 100 >= percent * (F.col("n") * 100 + partner))
    # A partner has all shingles in its block that it must share, so a block with fewer of them holds none.
    met = lists.select("shingle", "set_id", "n", "at", "rank").join(blocks, "shingle").where(may_hold).groupBy("set_id", "n", "block").agg(F.count(F.lit(1)).alias("found"))
    probes = stored(met.where(F.col("found") >= needed).select("set_id", "block"), "second_probes")
    links = links.unionAll(compare(probes, members, sets, percent))
    groups = components(links)

    smallest = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("least_id"))
    grouped = stored(smallest.join(groups, smallest["set_id"] == groups["node"], "left").select("set_id", "least_id", F.coalesce("root", "set_id").alias("root")), "groups")
    first = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = stored(grouped.join(first, "root").select("set_id", "component_id"), "named_sets")
    return rows.select("id", "n_shingles", "set_id").join(named, "set_id", "left") \
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"), "set_id")


def _needed_sets(hashed: DataFrame, rows: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """Whole shingle sets (``set_id``, ``shingles``) of the sets in ``members``, made again from one row of each.

    Where that very row is repeated, each task gives its set once; that adds no link.
    """
    wanted = stored(rows.join(members, "set_id", "left_semi").groupBy("set_id").agg(F.min("row_hash").alias("wanted")).select("wanted"), "wanted_texts")
    texts = hashed.join(sent_if_few(wanted), hashed["row_hash"] == wanted["wanted"], "left_semi").select("text")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = set()
        for batch in batches:
            sets = {set_id(s): np.sort(s.view(np.int64)) for s in text_sets(batch["text"], width)}
            new = [name for name in sets if name not in given]
            given.update(new)
            yield pa.RecordBatch.from_arrays([pa.array(new, pa.int64()), pa.array([sets[name] for name in new], pa.list_(pa.int64()))], names=["set_id", "shingles"])

    return stored(texts.mapInArrow(build, "set_id long, shingles array<long>"), "whole_sets")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-identical documents."""
    return join_similar_sets(spark.read.parquet(table_path(folder, "documents"))).drop("set_id")


def deduplication_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group, the first in the table, and every document that is in none.

    Null texts and texts without words stay, as they are like nothing.  Columns may have any name.
    """
    plain, name = under_own_names(docs)
    numbered = stored(plain.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    found = join_similar_sets(numbered, "_row", name["text"])
    return numbered.join(stored(found.where("_row != component_id").select("_row"), "repeated_rows"), "_row", "left_anti").drop("_row").toDF(*docs.columns)
