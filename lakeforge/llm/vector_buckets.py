"""Near-duplicate vectors by p-stable hashing.

Random projections cut into steps put near vectors into the same bucket in at least
one of several tables; vectors that meet in a bucket are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.components import components, local_roots
from lakeforge.llm.storage import stored
from lakeforge.sources.tables import table_path

COSINE = 0.93
TABLES = 20
PROJECTIONS = 14
STEP = 2.5
BLOCK = 1024
SEED = 11


def bucket_keys(unit: np.ndarray) -> np.ndarray:
    """One 32-bit bucket key per vector and table, for vectors of length one."""
    random = np.random.default_rng(SEED)
    lines = random.standard_normal((unit.shape[1], TABLES * PROJECTIONS))
    steps = np.floor((unit @ lines + random.uniform(0, STEP, TABLES * PROJECTIONS)) / STEP).astype(np.int64).reshape(len(unit), TABLES, PROJECTIONS)
    mixed = np.zeros((len(unit), TABLES), dtype=np.uint64)
    for k in range(PROJECTIONS):
        mixed = (mixed + steps[:, :, k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    return (mixed >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _matrix(lists: pa.Array, kind: type) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return np.asarray(lists.flatten().to_numpy(zero_copy_only=False), dtype=kind).reshape(len(lists), -1)


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = COSINE) -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Vectors of the same label are linked from ``cosine`` on, in double precision.  A vector that is null, all
    zero, or has null or non-finite components, and one without a label, is linked with nothing.  Vectors of
    different lengths are never linked.  Equal vectors are one node with a count; null ids name no group.
    """
    v = F.col("vector")
    sound = v.isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    rows = given.withColumn("node", F.when(F.coalesce(sound, F.lit(False)), F.xxhash64("label", F.size("vector"), "vector")))
    nodes = rows.where("node is not null").groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("least_id"),
                                                              F.first("label").alias("label"), F.first("vector").alias("vector"))
    nodes = stored(nodes, "vector_nodes")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(x) for x in batch["vector"]])
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                x = _matrix(part["vector"], np.float64)
                x = x / np.abs(x).max(axis=1, keepdims=True)
                keys = bucket_keys(x / np.linalg.norm(x, axis=1, keepdims=True))
                yield pa.RecordBatch.from_arrays([part["node"], pa.array(list(keys), pa.list_(pa.int32()))], names=["node", "keys"])

    keys = stored(nodes.select("node", "vector").mapInArrow(hashed, "node long, keys array<int>"), "vector_keys")
    placed = keys.join(nodes.select("node", "label", F.size("vector").alias("size")), "node") \
        .select("node", "keys", "label", "size", F.posexplode("keys").alias("table", "key")) \
        .withColumn("bucket", F.xxhash64("label", "size", "table", "key"))
    placed = stored(placed.select("node", "keys", "table", "bucket"), "vector_buckets")
    # A large bucket is cut into blocks, and each pair of blocks meets in a task of its own.
    sizes = stored(placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                   .select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "bucket_sizes")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    cells = placed.join(sizes, "bucket").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("node", "keys", "table", "bucket", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    cells = cells.join(nodes.select("node", "copies", "vector"), "node")

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        n, node, copies, side = len(table), table["node"].to_numpy(), table["copies"].to_numpy(), table["own"].to_numpy()
        own_table, across = table["table"][0].as_py(), table["low"][0].as_py() != table["high"][0].as_py()
        x, keys = _matrix(table["vector"], np.float64), _matrix(table["keys"], np.int32)
        x = x / np.abs(x).max(axis=1, keepdims=True)
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        count, left, right = np.zeros(n, np.int64), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for at in range(0, n, 256):
            i, j = np.nonzero(x[at: at + 256] @ x.T >= cosine)
            i += at
            fit = (i < j) & ((side[i] != side[j]) if across else True)
            i, j = i[fit], j[fit]
            for k in range(own_table):  # a pair counts in the first table where it meets
                new = keys[i, k] != keys[j, k]
                i, j = i[new], j[new]
            np.add.at(count, i, copies[j])
            np.add.at(count, j, copies[i])
            tie = local_roots(i, j, n)
            moved = np.flatnonzero(tie != np.arange(n))
            left.append(moved)
            right.append(tie[moved])
        root = local_roots(np.concatenate(left), np.concatenate(right), n)
        linked = np.flatnonzero(count)
        return pa.table({"a": node[linked], "b": node[root[linked]], "links": count[linked]})

    found = stored(cells.groupBy("bucket", "low", "high").applyInArrow(link, "a long, b long, links long"), "vector_links")
    groups = components(found.select("a", "b"))
    counts = stored(found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "link_counts")
    grouped = nodes.select("node", "copies", "least_id").join(groups, "node", "left").join(counts, "node", "left") \
        .select("node", "least_id", F.coalesce("root", "node").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    grouped = stored(grouped, "vector_groups")
    first = stored(grouped.groupBy("root").agg(F.min("least_id").alias("component_id")), "vector_group_ids")
    named = stored(grouped.join(first, "root").select("node", "n_links", "component_id"), "named_vectors")
    out = rows.select("id", "node").join(named, "node", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
                      F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return link_vectors(spark.read.parquet(table_path(folder, "embeddings")))
