"""Sharding by virtual slots.

Each record is hashed into one of a few thousand slots, bytes are summed per
slot, and a versioned map says which shard holds which slot.  Rebalancing edits
the map, never the records: a slot moves only when its shard is over its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.llm.storage import stored
from lakeforge.sources.tables import table_path

SLOTS = 4096
BINS = 16  # parts of a slot that are numbered on their own


def record_hash(*columns: str) -> Column:
    return F.xxhash64(*[F.col(c) for c in columns])


def initial_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 0 of the map: slots dealt to the shards in turn."""
    return spark.range(slots).select(F.lit(0).alias("version"), F.col("id").cast("int").alias("virtual_slot"),
                                     (F.col("id") % shards).cast("int").alias("shard"))


def rebalance(shard_map: DataFrame, slot_bytes: DataFrame, shards: int) -> DataFrame:
    """Append the next version of ``shard_map`` in which all shards hold nearly the same bytes.

    ``slot_bytes`` has ``virtual_slot`` and ``bytes``.  Slots are gone through from the
    largest; one stays where it is while its shard is below an equal share, else it moves to
    the emptiest shard.  The fold runs over one row that holds all slots, a fixed number.
    """
    latest = shard_map.groupBy("virtual_slot").agg(F.max(F.struct("version", "shard")).alias("m"))
    known = latest.join(slot_bytes, "virtual_slot", "left").select(
        F.struct((-F.coalesce("bytes", F.lit(0))).alias("less"), "virtual_slot", F.col("m.shard").alias("shard")).alias("s"),
        F.col("m.version").alias("version"))
    folded = known.agg(F.array_sort(F.collect_list("s")).alias("slots"), F.max("version").alias("version"),
                       (-F.sum("s.less") / F.lit(shards)).alias("share"))
    step = f"""aggregate(slots,
        named_struct('loads', array_repeat(0L, {shards}), 'placed', cast(array() as array<int>)),
        (acc, s) -> named_struct(
            'loads', transform(acc.loads, (v, i) -> v - if(i = if(acc.loads[s.shard] - s.less <= share, s.shard,
                cast(array_position(acc.loads, array_min(acc.loads)) - 1 as int)), s.less, 0L)),
            'placed', concat(acc.placed, array(if(acc.loads[s.shard] - s.less <= share, s.shard,
                cast(array_position(acc.loads, array_min(acc.loads)) - 1 as int))))),
        acc -> acc.placed)"""
    placed = folded.withColumn("placed", F.expr(step)).select(
        (F.col("version") + 1).alias("version"), F.inline(F.arrays_zip("slots", "placed")))
    return shard_map.unionByName(placed.select("version", F.col("slots.virtual_slot").alias("virtual_slot"),
                                               F.col("placed").alias("shard")))


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  slots: int = SLOTS) -> tuple[DataFrame, DataFrame]:
    """Shard of every record, and the versioned map.

    Adds ``shard`` (0 to ``shards`` - 1) and ``virtual_slot`` to all rows of ``docs``; columns
    of these names are replaced.  A record's size is its UTF-8 bytes plus one (null text: none).
    Id and text both enter the hash, so neither null ids nor one much-copied text fill a slot.
    An empty table gives no rows.
    """
    slot = F.pmod(record_hash(id_col, text_col), F.lit(slots)).cast("int")
    size = F.octet_length(F.coalesce(F.col(text_col), F.lit(""))).cast("long") + 1
    loads = docs.select(slot.alias("virtual_slot"), size.alias("bytes")).groupBy("virtual_slot").agg(F.sum("bytes").alias("bytes"))
    shard_map = stored(rebalance(initial_map(docs.sparkSession, shards, slots), loads, shards), "shard_map")
    newest = shard_map.where("version = 1").select(F.col("virtual_slot").alias("_slot"), F.col("shard").alias("_shard"))
    kept = docs.drop("shard", "virtual_slot").withColumn("_slot", slot)
    # The map has exactly `slots` rows, whatever the size of the corpus.
    out = kept.join(F.broadcast(newest), "_slot").withColumnRenamed("_slot", "virtual_slot").withColumnRenamed("_shard", "shard")
    return out.select(*[c for c in docs.columns if c not in ("shard", "virtual_slot")], "shard", "virtual_slot"), shard_map


def number_in_shard(placed: DataFrame, order: list[str], hash_col: str) -> DataFrame:
    """Add ``slot``: each row's place in its shard, gapless from 0.

    Rows are numbered within small bins of a virtual slot; a bin starts where the
    bins before it in the shard end.  There are at most slots x ``BINS`` bins.
    """
    binned = placed.withColumn("_bin", F.pmod(F.shiftright(hash_col, 40), F.lit(BINS)))
    counts = binned.groupBy("shard", "virtual_slot", "_bin").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot", "_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("virtual_slot", "_bin", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("virtual_slot", "_bin").orderBy(hash_col, *order))
    return binned.withColumn("_place", place).join(F.broadcast(starts), ["virtual_slot", "_bin"]) \
        .withColumn("slot", F.col("_start") + F.col("_place") - 1).drop("_bin", "_place", "_start")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, with each one's place in its shard."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    placed, _ = assign_shards(docs, 8)
    text = F.coalesce("text", F.lit(""))
    small = placed.select("doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"),
                          "shard", "virtual_slot", record_hash("doc_id", "text").alias("_hash"))
    return number_in_shard(small, ["doc_id", "size", "text_crc32"], "_hash").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def shard_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard; the last step of a corpus run."""
    return assign_shards(docs, 8)[0]
