"""Documents drawn so that they resemble a target collection.

Every run of words is hashed into a bucket.  A bucket that is more common in the target than in the
corpus gains, one that is rarer loses, and a document's weight is its mean gain.  Gumbel noise added to
the weights turns "the highest scores" into a random draw in which likely documents come more often.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.llm.storage import stored
from lakeforge.llm.words import text_bytes
from lakeforge.sources.tables import table_path

BUCKETS = 10_000
BLOCK = 64  # bytes that the position table covers
TEXT_BYTES = 1 << 20  # bytes worked on at once

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = np.zeros(256, dtype=bool)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


@lru_cache(maxsize=1)
def position_table() -> np.ndarray:
    """What a byte adds to the CRC-32 of a text, by its distance from the text's end and its value."""
    first = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], dtype=np.uint32)
    table = [first]
    for _ in range(BLOCK - 1):
        table.append(first[table[-1] & 0xFF] ^ (table[-1] >> 8))
    return np.stack(table)


@lru_cache(maxsize=64)
def moved_table(doubling: int) -> np.ndarray:
    """What each of the four bytes of a CRC becomes when ``BLOCK`` x 2**``doubling`` more bytes follow."""
    if doubling:
        return moved(moved_table(doubling - 1), doubling - 1)
    ends = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], dtype=np.uint32)
    for _ in range(BLOCK):
        ends = position_table()[0][ends & 0xFF] ^ (ends >> 8)
    return ends


def moved(crc: np.ndarray, doubling: int) -> np.ndarray:
    table = moved_table(doubling)
    return table[0][crc & 0xFF] ^ table[1][(crc >> 8) & 0xFF] ^ table[2][(crc >> 16) & 0xFF] ^ table[3][crc >> 24]


@lru_cache(maxsize=4096)
def length_constant(size: int) -> int:
    """The CRC-32 of ``size`` zero bytes: the part that depends on the length alone."""
    return zlib.crc32(bytes(size))


@lru_cache(maxsize=1)
def short_constants() -> np.ndarray:
    return np.array([length_constant(n) for n in range(BLOCK + 1)], dtype=np.uint32)


def span_crcs(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each non-empty span of ``data``.

    Spans are cut into blocks from their end.  A block's bytes are looked up in the position table and
    combined with XOR; blocks further from the end are then moved by the bytes that follow them.
    """
    sizes = ends - begins
    if not len(sizes):
        return np.empty(0, np.uint32)
    blocks = (sizes + BLOCK - 1) // BLOCK
    first = np.cumsum(blocks) - blocks
    span = np.repeat(np.arange(len(sizes)), blocks)
    behind = blocks[span] - 1 - (np.arange(len(span)) - first[span])
    stop = ends[span] - BLOCK * behind
    start = np.maximum(begins[span], stop - BLOCK)
    long = stop - start
    offset = np.cumsum(long) - long
    at = np.arange(long.sum()) + np.repeat(start - offset, long)
    parts = np.bitwise_xor.reduceat(position_table()[np.repeat(stop - 1, long) - at, data[at]], offset)
    for doubling in range(int(behind.max()).bit_length()):
        far = (behind >> doubling) & 1 == 1
        parts[far] = moved(parts[far], doubling)
    constants = short_constants()[np.minimum(sizes, BLOCK)]
    for i in np.flatnonzero(sizes > BLOCK):
        constants[i] = length_constant(int(sizes[i]))
    return np.bitwise_xor.reduceat(parts, first) ^ constants


def feature_crcs(texts: pa.Array, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts at a time: their places, how many words each has, and for each run of words its text's place and CRC-32."""
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(offsets) - 1:
        last = min(max(first + 1, int(np.searchsorted(offsets, offsets[first] + TEXT_BYTES, side="right")) - 1), len(offsets) - 1)
        limits = offsets[first: last + 1] - offsets[first]
        block = _LOWER[data[offsets[first]: offsets[last]]]
        inside = _WORD[block]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        edges = limits[:-1][np.diff(limits) > 0]
        opens[edges] = inside[edges]  # the last word of a text and the first of the next may touch
        begins = np.flatnonzero(opens)
        closes = inside.copy()
        closes[:-1] &= ~inside[1:] | opens[1:]
        ends = np.flatnonzero(closes) + 1
        text = np.searchsorted(limits, begins, side="right") - 1
        # Words joined by one blank each, whatever stood between them.
        size = ends - begins
        at = np.cumsum(size + 1) - size - 1
        joined = np.full(int((size + 1).sum()), 32, dtype=np.uint8)
        joined[np.arange(int(size.sum())) + np.repeat(np.arange(len(size)), size)] = block[inside]
        places, crcs = [np.empty(0, np.int64)], [np.empty(0, np.uint32)]
        for n in range(min(longest, len(begins))):
            whole = text[: len(text) - n] == text[n:]
            a, b = at[: len(at) - n][whole], (at + size)[n:][whole]
            cuts = np.searchsorted(np.cumsum(b - a), np.arange(TEXT_BYTES, int((b - a).sum()) + TEXT_BYTES, TEXT_BYTES), side="right")
            for low, high in zip([0, *cuts], [*cuts, len(a)]):
                crcs.append(span_crcs(joined, a[low:high], b[low:high]))
            places.append(text[: len(text) - n][whole])
        yield np.arange(first, last), np.bincount(text, minlength=last - first), np.concatenate(places) + first, np.concatenate(crcs)
        first = last


def _count_buckets(longest: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, _, crcs in feature_crcs(batch["text"], longest):
                total += np.bincount(crcs % buckets, minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found], pa.int64())], names=["bucket", "n"])
    return run


def bucket_counts(docs: DataFrame, text_col: str, longest: int, buckets: int) -> list[int]:
    """How often each bucket occurs in all texts."""
    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(_count_buckets(longest, buckets), "bucket int, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n"))
    out = [0] * buckets
    for row in counts.collect():  # `buckets` rows at most
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in the corpus, both smoothed by one."""
    s_all, t_all = sum(corpus) + len(corpus), sum(target) + len(target)
    return np.array([math.floor(1000 * math.log(float((t + 1) * s_all) / float((s + 1) * t_all))) for s, t in zip(corpus, target)], dtype=np.int64)


def _weigh(gains: np.ndarray, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, total = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for places, n, text, crcs in feature_crcs(batch["text"], longest):
                words[places] = n
                np.add.at(features, text, 1)
                np.add.at(total, text, gains[crcs % len(gains)])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(words), pa.array(features), pa.array(total // np.maximum(features, 1))],
                                             names=["id", "n_words", "n_features", "weight"])
    return run


def weigh_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", longest: int = 1,
                    buckets: int = BUCKETS) -> DataFrame:
    """``id_col``, ``n_words``, ``n_features`` and ``weight`` of every row of ``docs``, by likeness to the texts of ``target``.

    Features are runs of one to ``longest`` words of letters, digits and non-ASCII characters.  Null and
    empty texts have none and weigh 0, equal rows weigh the same, and other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, text_col, longest, buckets))
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(_weigh(gains, longest), f"id {kind}, n_words long, n_features long, weight long").withColumnRenamed("id", id_col)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: str = "2024", id_col: str = "doc_id",
             text_col: str = "text", longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, likely ones more often.

    Adds to ``weigh_documents`` the ``score`` and, for drawn rows, the ``rank`` from 1; the others have none.
    The noise depends on ``seed`` and the id alone, so reruns agree.  Equal scores go by id; rows that
    repeat an id are drawn one by one.  Rows without an id share one noise and come first among equals.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(seed), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))
    rows = stored(weigh_documents(docs, target, id_col, text_col, longest, buckets).withColumn("score", F.col("weight") + noise), "importance_scores")
    able = rows.where(F.col("n_words") >= least_words)
    # Scores are whole numbers within some ten thousands, so there are no more of them, whatever the size of the corpus.
    scores = able.groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(scores.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("_start"), "n"), "importance_ranks")
    drawn = (starts.agg(F.sum("n")).first()[0] or 0) * percent // 100
    placed = rows.join(F.broadcast(starts.where(F.col("_start") < drawn).drop("n")), "score", "left") \
        .withColumn("_start", F.when(F.col("n_words") >= least_words, F.col("_start")))
    rank = F.col("_start") + F.row_number().over(Window.partitionBy("score").orderBy(id_col, "n_features"))
    columns = [id_col, "n_words", "n_features", "weight", "score"]
    ranked = placed.where(F.col("_start").isNotNull()).withColumn("rank", rank.cast("long"))
    rest = placed.where(F.col("_start").isNull()).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).unionByName(rest.select(*columns, "rank"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn towards the benchmark's language; the others without a rank."""
    docs, target = (spark.read.parquet(table_path(folder, name)) for name in ("documents", "benchmark"))
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
