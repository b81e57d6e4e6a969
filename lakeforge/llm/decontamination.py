"""Benchmark decontamination by greedy string tiling.

Runs of words shared by a document and a test item are found by rolling hashes.
The longest run is marked first, then the next that does not overlap it, and so
on; the share of the item's words under tiles tells whether it leaked, in
whatever order its parts stand.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lakeforge.llm.words import shingle_hashes, word_hashes
from lakeforge.sources.tables import table_path

WIDTH = 5
COVERAGE = 0.8
BLOCK_WORDS = 1_000_000
FILTER_BITS = 22


def tile(doc_at: np.ndarray, item_at: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (place in the document, place in the item, length), from matching runs of ``width`` words.

    ``doc_at`` and ``item_at`` are the places where the runs start.
    """
    order = np.lexsort((doc_at, doc_at - item_at))
    doc_at, item_at = doc_at[order], item_at[order]
    breaks = np.flatnonzero((np.diff(doc_at) != 1) | (np.diff(item_at) != 1)) + 1
    begins, ends = np.concatenate(([0], breaks)), np.concatenate((breaks, [len(doc_at)]))
    open_runs = [(-int(e - b + width - 1), int(doc_at[b]), int(item_at[b])) for b, e in zip(begins, ends)]
    heapq.heapify(open_runs)
    in_doc, in_item, tiles = set(), set(), []
    while open_runs:
        size, d, t = heapq.heappop(open_runs)
        free = [k for k in range(-size) if d + k not in in_doc and t + k not in in_item]
        if len(free) == -size:
            in_doc.update(range(d, d - size))
            in_item.update(range(t, t - size))
            tiles.append((d, t, -size))
            continue
        start = 0
        for k in range(1, len(free) + 1):  # what earlier tiles left of the run
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= width:
                    heapq.heappush(open_runs, (start - k, d + free[start], t + free[start]))
                start = k
    return tiles


class _Items:
    """Seeds of a block of test items, sorted for look-up."""

    def __init__(self, texts: list[str], width: int) -> None:
        words, ends = word_hashes(pa.array(texts, pa.string()))
        self.sizes = np.diff(ends)
        runs = [shingle_hashes(words[a:b], width) if b - a >= width else words[:0] for a, b in zip(ends, ends[1:])]
        seeds = np.concatenate([*runs, np.empty(0, np.uint64)])
        order = np.argsort(seeds, kind="stable")
        self.seeds = seeds[order]
        self.item = np.repeat(np.arange(len(runs)), [len(r) for r in runs])[order]
        self.place = np.concatenate([*[np.arange(len(r)) for r in runs], np.empty(0, np.int64)])[order]
        self.known = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.known[self.seeds >> np.uint64(64 - FILTER_BITS)] = True

    def leaks(self, words: np.ndarray, width: int, coverage: float) -> Iterator[tuple[int, float, int, int]]:
        """Item, coverage, number of tiles and longest tile, for each item that one text covers."""
        if len(words) < width or not len(self.seeds):
            return
        runs = shingle_hashes(words, width)
        at = np.flatnonzero(self.known[runs >> np.uint64(64 - FILTER_BITS)])
        first, last = (np.searchsorted(self.seeds, runs[at], side=s) for s in ("left", "right"))
        times = last - first
        if not times.sum():
            return
        doc_at = np.repeat(at, times)
        seed = np.repeat(first - (np.cumsum(times) - times), times) + np.arange(times.sum())
        item, place = self.item[seed], self.place[seed]
        for i in np.unique(item):
            own = item == i
            reach = np.unique((np.unique(place[own])[:, None] + np.arange(width)).ravel())
            if len(reach) < coverage * self.sizes[i]:
                continue  # no tiling covers more words than all runs together
            tiles = tile(doc_at[own], place[own], width)
            covered = sum(t[2] for t in tiles)
            if covered >= coverage * self.sizes[i]:
                yield int(i), covered / int(self.sizes[i]), len(tiles), max(t[2] for t in tiles)


def item_blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of all test items, in blocks of about ``BLOCK_WORDS`` words.

    One block at a time goes to the documents, so memory is bounded for a benchmark of any size.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.coalesce(text_col, F.lit("")).alias("text"))
    words = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("n")).first()["n"] // 5
    blocks = int(words // BLOCK_WORDS) + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        yield [r["item"] for r in rows], [r["text"] for r in rows]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", width: int = WIDTH, coverage: float = COVERAGE) -> DataFrame:
    """Test items that stand in documents: ``id_col``, ``item_col``, ``coverage``, ``n_tiles``, ``longest_tile``.

    An item has leaked when tiles of ``width`` words or more cover ``coverage`` of it.  Items and texts of
    fewer than ``width`` words, null texts and empty tables match nothing; of repeated documents or items
    each row is compared.
    """
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = given.select("id").join(benchmark.select(F.col(item_col).alias("item")).limit(0), F.lit(True)).withColumns(
        {"coverage": F.lit(0.0), "n_tiles": F.lit(0), "longest_tile": F.lit(0)}).schema
    arrow = to_arrow_schema(out)

    def finder(names: list, texts: list[str]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = _Items(texts, width)
            for batch in batches:
                words, ends = word_hashes(batch["text"])
                leaks = [(n, *leak) for n in range(len(batch)) for leak in known.leaks(words[ends[n]: ends[n + 1]], width, coverage)]
                columns = [batch["id"].take(pa.array([x[0] for x in leaks], pa.int64())), [names[x[1]] for x in leaks], *[[x[k] for x in leaks] for k in (2, 3, 4)]]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, arrow)], names=arrow.names)
        return run

    found = [given.mapInArrow(finder(*block), out) for block in item_blocks(benchmark, item_col, item_text_col)]
    return reduce(DataFrame.unionAll, found).withColumnsRenamed({"id": id_col, "item": item_col})


def drop_leaked(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                item_text_col: str = "text", width: int = WIDTH, coverage: float = COVERAGE) -> DataFrame:
    """The rows of ``docs`` in which ``find_leaks`` finds no item, with all their columns."""
    def cleaner(texts: list[str]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = _Items(texts, width)
            for batch in batches:
                words, ends = word_hashes(batch[text_col])
                clean = [next(known.leaks(words[a:b], width, coverage), None) is None for a, b in zip(ends, ends[1:])]
                yield batch.filter(pa.array(clean, pa.bool_()))
        return run

    for _, texts in item_blocks(benchmark, item_col, item_text_col):
        docs = docs.mapInArrow(cleaner(texts), docs.schema)
    return docs


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents, one row per document and item."""
    return find_leaks(spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "benchmark")))


def decontamination_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return drop_leaked(docs, spark.read.parquet(table_path(folder, "benchmark")))
