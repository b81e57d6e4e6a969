"""The stages of the corpus pipeline on rows with any columns.  All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from lakeforge.llm import mixing, quality, set_join, sharding
from lakeforge.llm.storage import delete_tables, stored, tables_made

CLASHING = ["kept", "tails", "_row", "taken", "target", "_size", "positions", "id", "set_id", "_hash"]
COLUMNS = ["doc_id", "text", "source"]


def words(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    texts = [words(i) if i % 3 else words(i).replace(" ", "### ") for i in range(120)]
    rows = [(i, t, f"s{i % 4}") for i, t in enumerate(texts)] + [(200, texts[1], None), (201, None, "s1"), (202, "", "s1"), (None, texts[1] + " end", "s1")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").select("*", *[F.concat(F.lit(c), F.col("doc_id")).alias(c) for c in CLASHING])


def unharmed(before, after):
    """Rows keep their columns and values."""
    assert after.columns == before.columns
    assert after.exceptAll(before).count() == 0


def test_quality_keeps_sound_documents(spark, folder, docs):
    kept = quality.quality_stage(spark, docs, folder)
    unharmed(docs, kept)
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert len([i for i in range(120) if (i in ids) == (i % 3 > 0)]) >= 118 and not ids & {201, 202}


def test_one_document_of_a_group_stays(spark, folder, docs):
    kept = set_join.deduplication_stage(spark, docs, folder)
    unharmed(docs, kept)
    assert docs.exceptAll(kept).count() == 2 and {201, 202} <= {r.doc_id for r in kept.select("doc_id").collect()}


def test_mix_keeps_whole_rows(spark, folder, docs):
    mixed = mixing.mix_stage(spark, docs, folder)
    assert mixed.columns == docs.columns and mixed.distinct().exceptAll(docs).count() == 0
    assert mixed.count() > 60 and mixing.mix_stage(spark, docs.limit(0), folder).count() == 0


def test_shards_have_all_rows(spark, folder, docs):
    placed = sharding.shard_stage(spark, docs, folder)
    unharmed(docs, placed.drop("shard", "virtual_slot"))
    assert placed.count() == docs.count() and {r.shard for r in placed.collect()} <= set(range(8))


def test_only_tables_made_in_the_block_are_deleted(spark):
    earlier = stored(spark.range(3), "earlier")
    with tables_made() as made:
        stored(spark.range(5), "later")
    assert len(made) == 1
    delete_tables(spark, made)
    assert made == [] and earlier.count() == 3
