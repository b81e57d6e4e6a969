"""Token ids in a compact binary form.

Ids are numbered anew by how often the corpus uses them, so frequent ones fit in one
byte.  Each number takes one to four whole bytes; how many is kept apart in control
bytes, four numbers to a byte, which a look-up table turns into positions.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeforge.llm.storage import delete_tables, stored, tables_made
from lakeforge.session import fresh_location
from lakeforge.sources.tables import table_path

END_ID = 2
KNOWN_PIECES = 800_000

# Bytes taken by each of the four numbers under a control byte.
SIZES = np.array([[(c >> (2 * k) & 3) + 1 for k in range(4)] for c in range(256)], dtype=np.uint8)
USED = (np.arange(4) < SIZES[:, :, None]).reshape(256, 16)


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    n = np.zeros(-(-len(numbers) // 4) * 4, dtype="<u4")
    n[: len(numbers)] = numbers
    codes = ((n > 0xFF).view(np.uint8) + (n > 0xFFFF) + (n > 0xFFFFFF)).view("<u4")
    # Two bits of each of four bytes, brought together in the lowest one.
    control = (codes | codes >> 6 | codes >> 12 | codes >> 18).astype(np.uint8)
    used = USED[control].ravel()[: 4 * len(numbers)]
    return control.tobytes(), n.view(np.uint8)[: len(used)][used].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``pack`` was given."""
    out = np.zeros(4 * count, dtype=np.uint8)
    out[USED[np.frombuffer(control, np.uint8)].ravel()[: 4 * count]] = np.frombuffer(data, np.uint8)
    return out.view("<u4")


# Byte-level vocabularies write each byte as a visible character: printable ones as themselves, all others from U+0100 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
VISIBLE = "".join(map(chr, (b if b in PRINTABLE else 256 + sum(c not in PRINTABLE for c in range(b)) for b in range(256))))


class Pieces(dict):
    """Token ids of pieces of text as bytes, worked out when a piece is first met."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer, self.merges = tokenizer, tokenizer.model

    def __missing__(self, piece: str) -> bytes:
        if piece.removeprefix(" ").isalpha():
            # A single word is not cut further, so its merges can be asked for directly.
            found = [token.id for token in self.merges.tokenize(charmap_decode(piece.encode(), "strict", VISIBLE)[0])]
        else:
            found = self.tokenizer.encode(piece, add_special_tokens=False).ids
        ids = self[piece] = array("I", found).tobytes()
        return ids


class PieceEncoder:
    """Encodes texts piece by piece, so a word that returns is looked up instead of merged again.

    A byte-level tokenizer first cuts a text into words, numbers, punctuation and white space, each
    with the blank before it, and never joins across the cuts.  Pieces follow the same cuts, or
    coarser ones in texts with apostrophes or underscores.  Texts with control characters that Python alone takes for white
    space, or with one of the tokenizer's added tokens (such as an end-of-text mark), are encoded whole.
    """

    CONTROL = re.compile(r"[\x1c-\x1f]")
    FINE = re.compile(r" ?\w+| ?[^\w\s]+|\s+(?!\S)|\s+")
    COARSE = re.compile(r" ?\S+|\s+(?!\S)|\s+")

    def __init__(self, tokenizer: str) -> None:
        self.whole, plain = Tokenizer.from_str(tokenizer), Tokenizer.from_str(tokenizer)
        # Texts without added tokens get the same ids, sooner, from a tokenizer that does not look for them.
        plain.encode_special_tokens = True
        self.added = [token.content for token in self.whole.get_added_tokens_decoder().values()]
        self.known = Pieces(plain)

    def __call__(self, text: str) -> np.ndarray:
        if any(token in text for token in self.added) or self.CONTROL.search(text):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, dtype="<u4")
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        pieces = (self.COARSE if "'" in text or "_" in text else self.FINE).findall(text)
        return np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<u4")


@lru_cache(maxsize=1)
def piece_encoder(tokenizer: str) -> PieceEncoder:
    """The encoder of this Python process; tasks that follow each other share what it knows."""
    return PieceEncoder(tokenizer)


def write_tokens(docs: DataFrame, tokenizer: str, home: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> None:
    """Encode all rows of ``docs`` and write them to ``<home>/documents``, file after file in ascending order of ``id_col``.

    A row has ``id_col``, ``part`` and ``before`` (the file's number and the tokens in front of the document there),
    ``n_tokens`` (with ``end_id``, which closes each document), ``control`` and ``data``.  ``<home>/vocabulary`` gives
    the token id of each number.  Null texts are empty, null ids come first, rows of equal id stand together in any
    order, and no rows give no rows.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shared.value)
        for batch in batches:
            ids = [np.append(encoder(t or ""), end_id).astype("<u4") for t in batch["text"].to_pylist()]
            small = [i.astype("<u2") if i.max() < 1 << 16 else i for i in ids]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([len(i) for i in ids], pa.int64()), pa.array([i.tobytes() for i in small], pa.binary())],
                                             names=["id", "n_tokens", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, dtype=np.int64)
        for batch in batches:
            own = np.bincount(np.concatenate([_ids(raw, n) for raw, n in zip(batch["ids"].to_pylist(), batch["n_tokens"].to_pylist())] or [np.empty(0, "<u2")]))
            if len(own) > len(total):
                total = np.pad(total, (0, len(own) - len(total)))
            total[: len(own)] += own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["token", "n"])

    with tables_made() as made:
        plain = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(encode, f"id {kind}, n_tokens long, ids binary"), "token_ids")
        # One row per token of the vocabulary at most.
        ranked = plain.select("ids", "n_tokens").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect()
        vocabulary = [r["token"] for r in sorted(ranked, key=lambda r: (-r["n"], r["token"]))]
        number = np.zeros(max(vocabulary, default=0) + 1, dtype=np.uint32)
        number[vocabulary] = np.arange(len(vocabulary))

        def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            before = 0
            for batch in batches:
                sizes = batch["n_tokens"].to_numpy()
                packed = [pack(number[_ids(raw, n)]) for raw, n in zip(batch["ids"].to_pylist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(before + np.cumsum(sizes) - sizes), batch["n_tokens"], pa.array([p[0] for p in packed], pa.binary()),
                                                  pa.array([p[1] for p in packed], pa.binary())], names=["id", "before", "n_tokens", "control", "data"])
                before += int(sizes.sum())

        # The second key deals out rows that share an id.  Ids of tokens are sorted, not texts, which take twice the room.
        ordered = plain.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange("id", "_row").sortWithinPartitions("id", "_row").drop("_row")
        ordered.mapInArrow(compress, f"id {kind}, before long, n_tokens long, control binary, data binary") \
            .select(F.col("id").alias(id_col), F.spark_partition_id().alias("part"), "before", "n_tokens", "control", "data").write.parquet(f"{home}/documents")
        spark.createDataFrame(list(enumerate(vocabulary)), "number int, token long").write.parquet(f"{home}/vocabulary")
    delete_tables(spark, made)


def _ids(raw: bytes, count: int) -> np.ndarray:
    return np.frombuffer(raw, "<u2" if len(raw) == 2 * count else "<u4")


def read_tokens(spark: SparkSession, home: str, id_col: str = "doc_id") -> DataFrame:
    """Decode the documents written to ``home``: ``id_col``, ``start`` (tokens of all documents before), ``n_tokens``, ``ids_crc32``."""
    files = spark.read.parquet(f"{home}/documents").withColumnRenamed(id_col, "id")
    kind = files.schema["id"].dataType.simpleString()
    token = np.array([r["token"] for r in spark.read.parquet(f"{home}/vocabulary").orderBy("number").collect()], dtype="<u4")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(token[unpack(c, d, n)].tobytes()) for c, d, n in zip(*(batch[x].to_pylist() for x in ("control", "data", "n_tokens")))]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in ("id", "part", "before", "n_tokens")], pa.array(sums, pa.int64())],
                                             names=["id", "part", "before", "n_tokens", "ids_crc32"])

    # One row per written part, in the order of the ids.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    starts = parts.select("part", F.coalesce(F.sum("_n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"))
    decoded = files.mapInArrow(decode, f"id {kind}, part int, before long, n_tokens long, ids_crc32 long")
    return decoded.join(F.broadcast(starts), "part").select(F.col("id").alias(id_col), (F.col("_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Position, length and checksum of every document in the token files, read back from them."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    home = fresh_location(spark, "token_files")
    write_tokens(spark.read.parquet(table_path(folder, "documents")), tokenizer, home)
    return read_tokens(spark, home)
