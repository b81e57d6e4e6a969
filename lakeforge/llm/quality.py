"""Text quality by ordinal regression on graded ratings.

One set of weights over hashed pieces of text gives a document its place on a line;
ordered thresholds cut the line into grades.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.storage import stored, under_own_names
from lakeforge.llm.training import labelled_sample
from lakeforge.llm.words import text_bytes, word_hashes
from lakeforge.sources.tables import table_path

PIECES = 2048
STYLE = 3
ROWS = 512


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: hashed three-byte pieces, repeated and distinct words, and length."""
    data, ends = text_bytes(texts)
    wide = data.astype(np.uint32)
    out = np.zeros((len(texts), PIECES + STYLE), dtype=np.float32)
    pieces = np.empty(0, np.int64)
    if len(wide) > 2:
        mixed = (wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA77) + wide[2:] * np.uint32(0xC2B2AE3D))
        pieces = (mixed >> np.uint32(21)).astype(np.int64)
    words, bounds = word_hashes(texts)
    for i in range(len(texts)):
        own = pieces[ends[i]: max(ends[i + 1] - 2, ends[i])]
        if len(own):
            out[i, :PIECES] = np.sqrt(np.bincount(own, minlength=PIECES) / len(own))
        w = words[bounds[i]: bounds[i + 1]]
        if len(w):
            ordered = np.sort(w)
            out[i, PIECES:] = (np.mean(w[1:] == w[:-1]) if len(w) > 1 else 0, (1 + np.count_nonzero(ordered[1:] != ordered[:-1])) / len(w), np.log1p(len(w)) / 10)
    return out


@dataclass(frozen=True)
class GradeModel:
    """Weights shared by all grades, and the thresholds between them in rising order."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, x: np.ndarray) -> np.ndarray:
        """Probability of each grade or a higher one, from grade 1 upwards."""
        return 1 / (1 + np.exp(-np.clip((x @ self.weights)[:, None] - self.thresholds[None, :], -30, 30)))


def fit_grades(x: np.ndarray, grade: np.ndarray, grades: int, rounds: int = 400, rate: float = 0.05, ridge: float = 1e-4) -> GradeModel:
    """Cumulative-link regression by gradient steps with momentum.

    A threshold is the one before it plus a positive gap, so they stay ordered.
    """
    centre, scale = x.mean(axis=0), x.std(axis=0) + 0.02
    z = (x - centre) / scale
    above = (grade[:, None] > np.arange(grades - 1)[None, :]).astype(np.float32)
    free = np.concatenate([np.zeros(x.shape[1]), [-1.0], np.zeros(grades - 2)]).astype(np.float32)
    first, second = np.zeros_like(free), np.zeros_like(free)
    n = x.shape[1]

    def thresholds(p: np.ndarray) -> np.ndarray:
        return p[n] + np.concatenate([[0], np.cumsum(np.exp(p[n + 1:]))])

    for step in range(1, rounds + 1):
        miss = (1 / (1 + np.exp(-np.clip((z @ free[:n])[:, None] - thresholds(free), -30, 30))) - above) / len(z)
        slope = np.concatenate([z.T @ miss.sum(axis=1).astype(np.float32) + ridge * free[:n], [-miss.sum()],
                                [-miss[:, k + 1:].sum() * np.exp(free[n + 1 + k]) for k in range(grades - 2)]]).astype(np.float32)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        free = free - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    weights = free[:n] / scale
    return GradeModel(weights.astype(np.float32), (thresholds(free) + centre @ weights).astype(np.float32))


def train_grades(sample: DataFrame, grades: int) -> GradeModel:
    """Fit on rows of ``text`` and ``label`` (0 to ``grades`` - 1); a bounded sample is gathered as features.

    Without any rows, every document gets the highest grade for certain.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                yield pa.RecordBatch.from_arrays([part["label"], pa.array([r.tobytes() for r in features(part["text"])], pa.binary())], names=["label", "x"])

    rows = stored(sample.select("text", "label").mapInArrow(run, "label int, x binary"), "quality_sample").toPandas()
    if rows.empty:
        return GradeModel(np.zeros(PIECES + STYLE, np.float32), np.full(grades - 1, -30, np.float32))
    return fit_grades(np.frombuffer(b"".join(rows["x"]), np.float32).reshape(len(rows), -1), rows["label"].to_numpy(), grades)


def grade_documents(docs: DataFrame, model: GradeModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """All rows and columns of ``docs`` with ``expected_grade``, ``tails`` and ``kept`` (replaced if present).

    ``tails`` has the probability of grade 1 or higher, of grade 2 or higher and so on; a row is kept if the
    first reaches ``threshold``.  Null and empty texts are never kept: their expected grade is 0.
    """
    rest = [c for c in docs.columns if c not in ("expected_grade", "tails", "kept")]
    grades = len(model.thresholds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                texts = part[text_col].fill_null("")
                tails = model.tails(features(texts)).astype(np.float64)
                tails[np.array([not t.strip() for t in texts.to_pylist()], dtype=bool)] = 0
                yield pa.RecordBatch.from_arrays([*[part[c] for c in rest], pa.array(tails.sum(axis=1)), pa.array(list(tails), pa.list_(pa.float64())),
                                                  pa.array(tails[:, 0] >= threshold)], names=[*rest, "expected_grade", "tails", "kept"])

    assert grades >= 1
    schema = docs.select(rest).withColumns({"expected_grade": F.lit(0.0), "tails": F.array(F.lit(0.0)), "kept": F.lit(True)}).schema
    return docs.select(rest).mapInArrow(run, schema)


def document_model(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> GradeModel:
    """Grades 0: junk, 1: sound text that is abusive, 2: sound text; fitted on ``sample`` labelled documents at most."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, F.when(F.col("toxic") == 1, 1).otherwise(2))
    return train_grades(labelled_sample(docs, labels, grade, sample), 3)


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of all documents, and whether each is kept."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    model = document_model(docs, spark.read.parquet(table_path(folder, "labels")))
    return grade_documents(docs, model).drop("text")


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality model keeps, with all their columns, whatever these are called.

    Null and empty texts go.  Equal rows share their fate, and no documents give none.
    """
    model = document_model(docs, spark.read.parquet(table_path(folder, "labels")))
    plain, name = under_own_names(docs)
    return grade_documents(plain, model, name["text"]).where("kept").select(*name.values()).toDF(*docs.columns)
