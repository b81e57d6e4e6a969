"""Toxicity by a weighted lexicon that is matched in one pass over each text.

Homoglyphs, accents and digits that stand for letters are folded first, in the
texts as in the lexicon.  Words that mark toxic labels get weights, and beginnings of
words where no single word does as well; phrases in which they are harmless take them back.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.storage import stored
from lakeforge.llm.training import labelled_sample
from lakeforge.sources.tables import table_path

# Characters written in place of a Latin letter that Unicode does not relate to it.
LOOKALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "l": "i",
    "а": "a", "в": "b", "е": "e", "з": "e", "і": "i", "ї": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o",
    "р": "p", "с": "c", "ѕ": "s", "т": "t", "у": "y", "х": "x", "ԁ": "d", "ո": "n", "ӏ": "i",
    "α": "a", "β": "b", "γ": "y", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "ß": "s", "æ": "a", "ø": "o", "đ": "d", "ı": "i", "ł": "i",
}
# Phrases in which a word of abuse is none.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "class clown", "pathetic fallacy", "pond scum", "soap scum")
PREFIXES = (4, 5, 6, 7)
CHANCE = 1  # terms that may enter by chance
FAMILY = 1.5  # times as many toxic texts as its best word a beginning needs to stand for its whole family


class _Fold(dict):
    """Translation table that works out each character when it first occurs."""

    def __missing__(self, code: int) -> str:
        char = chr(code).lower()
        parts = [c for c in unicodedata.normalize("NFKD", char) if not unicodedata.combining(c)]
        folded = "".join(LOOKALIKES.get(c, c) for c in parts)
        if unicodedata.category(chr(code)) in ("Cf", "Mn"):
            folded = ""
        elif not (folded.isascii() and folded.isalpha()):
            folded = " "
        self[code] = folded
        return folded


_FOLD = _Fold()


def fold(text: str) -> str:
    """Lower-case Latin skeleton of a text: letters and blanks, with a blank at either end."""
    return f" {text.translate(_FOLD)} "


@dataclass(frozen=True)
class Lexicon:
    """Folded terms with weights, harmless phrases, and the logistic curve from matches to a score."""

    terms: tuple[tuple[str, float], ...] = ()
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, ...] = field(default=(-3.0, 0.0, 0.0))


@lru_cache(maxsize=2)
def _automaton(terms: tuple, exceptions: tuple) -> ahocorasick.Automaton:
    out = ahocorasick.Automaton()
    for phrase in exceptions:
        key = fold(phrase).rstrip()
        out.add_word(key, (len(key), 0.0))
    for term, weight in terms:
        out.add_word(term, (len(term), weight))
    if len(out):
        out.make_automaton()
    return out


def matched(text: str, lexicon: Lexicon) -> tuple[float, int]:
    """Summed weight of the terms in a text outside harmless phrases, and its number of words."""
    folded, words = fold(text), max(len(text.split()), 1)
    automaton = _automaton(lexicon.terms, lexicon.exceptions)
    if not len(automaton):
        return 0.0, words
    hits, harmless = {}, set()
    for end, (size, weight) in automaton.iter(folded):
        begin = end + 1 - size
        if weight:
            hits[begin] = max(weight, hits.get(begin, 0.0))  # one word counts once
        else:
            harmless.update(range(begin, end + 1))
    return sum(weight for at, weight in hits.items() if at not in harmless), words


def _inputs(weight: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What the score sees: the weight matched, and the same per thousand words."""
    return np.stack([np.ones(len(weight)), np.log1p(weight), np.log1p(1000 * weight / words)], axis=1)


def _curve(x: np.ndarray, y: np.ndarray, rounds: int = 30, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
    return w


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen, toxic = Counter(), Counter()
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            words = set(fold(text).split())
            terms = {f" {w[:k]}" for w in words for k in PREFIXES if len(w) >= k} | {f" {w} " for w in words}
            seen.update(terms)
            if label:
                toxic.update(terms)
        yield pa.RecordBatch.from_pydict({"term": pa.array(list(seen), pa.string()), "seen": pa.array(list(seen.values()), pa.int64()),
                                          "toxic": pa.array([toxic[t] for t in seen], pa.int64())})


def fit_lexicon(sample: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn terms, weights and the score's curve from rows of ``text`` and ``label`` (1: toxic).

    A term enters when its share of toxic texts is too high for chance, given how many terms were
    tried.  The beginning of a word also opens harmless words ("path" for "pathetic"), so it enters only
    where it marks ``FAMILY`` times as many toxic texts as any one word with it.  Without texts of both labels the lexicon is empty and all scores are low.
    """
    sample = stored(sample, "toxicity_sample")
    totals = sample.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    if not 0 < totals["toxic"] < totals["n"]:
        return Lexicon(exceptions=exceptions)
    counts = stored(sample.mapInArrow(_count_terms, "term string, seen long, toxic long").groupBy("term")
                    .agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")).where("toxic >= 3"), "toxicity_terms")
    base, tried = totals["toxic"] / totals["n"], max(counts.count(), 1)
    # Chernoff's bound on seeing this many toxic texts by chance.
    p = F.col("toxic") / F.col("seen")
    surprise = F.col("seen") * (p * F.log(p / base) + F.when(p < 1, (1 - p) * F.log((1 - p) / (1 - base))).otherwise(0.0))
    telling = counts.where((p >= 0.5) & (surprise >= float(np.log(tried / CHANCE)))).collect()
    best = Counter()  # toxic texts of the best whole word with each beginning
    for row in telling:
        if row["term"].endswith(" "):
            for k in PREFIXES:
                best[row["term"][:k + 1]] = max(best[row["term"][:k + 1]], row["toxic"])
    telling = [row for row in telling if row["term"].endswith(" ") or row["toxic"] > FAMILY * best[row["term"]]]
    terms: dict[str, float] = {}
    for row in sorted(telling, key=lambda r: (-round(r["toxic"] / r["seen"], 2), len(r["term"]), r["term"])):
        term = row["term"]
        if any(term.startswith(t) or t.startswith(term) for t in terms):
            continue
        clean, toxic = row["seen"] - row["toxic"], row["toxic"]
        terms[term] = float(np.log((toxic + 0.5) / (totals["toxic"] + 1)) - np.log((clean + 0.5) / (totals["n"] - totals["toxic"] + 1)))
    plain = Lexicon(tuple(sorted(terms.items())), exceptions)
    seen = sample.select("label", "text").mapInArrow(_matcher(plain, ["label"]), "label int, weight double, words long").toPandas()
    curve = _curve(_inputs(seen["weight"].to_numpy(), seen["words"].to_numpy()), seen["label"].to_numpy())
    return Lexicon(plain.terms, exceptions, tuple(map(float, curve)))


def _matcher(lexicon: Lexicon, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [matched(t or "", lexicon) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in keep], pa.array([f[0] for f in found], pa.float64()),
                                              pa.array([f[1] for f in found], pa.int64())], names=[*keep, "weight", "words"])
    return run


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` (0 to 1), ``weight`` and ``words`` of every row of ``docs``.

    Null and empty texts match nothing and get the lowest score.  Other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(_matcher(lexicon, ["id"]), f"id {kind}, weight double, words long")
    a, b, c = lexicon.curve
    line = F.lit(a) + F.lit(b) * F.log1p("weight") + F.lit(c) * F.log1p(1000 * F.col("weight") / F.col("words"))
    return found.select(F.col("id").alias(id_col), (1 / (1 + F.exp(-line))).alias("score"), "weight", "words")


def toxic_documents(spark: SparkSession, folder: str, sample: int = 8000) -> DataFrame:
    """Toxicity of all documents; a third of the ids is held out from learning."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(folder, "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    lexicon = fit_lexicon(labelled_sample(docs, labels.where(~held_out), F.col("toxic"), sample))
    return score_toxicity(docs, lexicon).select("doc_id", held_out.alias("held_out"), "score",
                                                (F.col("score") >= 0.7).cast("int").alias("predicted"), "weight", "words")
