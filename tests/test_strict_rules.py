"""Rules for text, loads and ids that tolerate no near misses."""

import os
import time

import pytest
from pyspark.sql import functions as F

from lakeforge.functions import documents, geo, network
from lakeforge.operators.changes import merge_update
from lakeforge.operators.ids import assign_ids
from lakeforge.plans.tweets import created_instant
from lakeforge.streaming.ingest import changes_stream


def values(spark, texts, expression):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(expression(F.col("t"))).collect()]


def test_text_after_a_json_value_is_rejected(spark):
    # Deliberately corrupted documents, made up for the test.
    bad = ["[1] junk", "[1][5]", '{"a":1} junk', "[1]]", "1,2", "", "[5]} x {", None]
    good = ["[1]", ' {"a": [1, {"b": null}]} ', "null", '"x"']
    assert values(spark, bad, lambda t: documents.parse_document(t).isNull()) == [True] * len(bad)
    assert values(spark, good, lambda t: documents.parse_document(t).isNull()) == [False] * len(good)


def test_addresses_points_and_dates_allow_nothing_else(spark):
    assert values(spark, ["1.2.3.4", "1.2.3.4\n"], network.ipv4_to_int) == [16909060, None]
    assert values(spark, ["POINT(1.5 2)", " POINT ( 1.5 2 ) ", "POINT(1.5 2)\n"], geo.point_lng) == [1.5, None, None]
    dates = ["Wed Jan 01 10:00:00 +0000 2025", "Wed Jan 01 10:00:00 +0100 2025", "Xyz Jan 01 10:00:00 +0000 2025"]
    assert [d is None for d in values(spark, dates, created_instant)] == [False, True, True]


@pytest.mark.parametrize("ranges", [8, 800, 8000])
def test_ids_are_gapless_and_go_on_after_stored_ones(spark, ranges):
    keys = spark.range(0, 3000, 7).withColumn("k", F.col("id") * F.col("id"))
    first = assign_ids(keys, "k", "uid", start=1, step=2, ranges=ranges)
    rows = [r.uid for r in first.orderBy("k").collect()]
    assert rows == [1 + 2 * i for i in range(len(rows))]
    more = assign_ids(spark.range(3).withColumnRenamed("id", "k"), "k", "uid", start=1, step=2, ranges=ranges, existing=first)
    assert sorted(r.uid for r in more.collect()) == [rows[-1] + 2, rows[-1] + 4, rows[-1] + 6]


def test_two_edits_of_one_key_fail_even_without_a_match(spark):
    orders = spark.createDataFrame([(1, False)], "k long, done boolean")
    edits = spark.createDataFrame([(9, True), (9, False)], "k long, done boolean")
    with pytest.raises(Exception, match="several rows for one key"):
        merge_update(orders, edits, {"k": "k"}, {"done": "done"}).collect()


def test_streams_take_files_of_any_age(spark, tmp_path):
    table = str(tmp_path / "table")
    for i in range(2):
        spark.range(3).coalesce(1).write.mode("append").parquet(table)
        if i == 0:
            for name in os.listdir(table):
                old = time.time() - 20 * 86400
                os.utime(os.path.join(table, name), (old, old))
    changes_stream(spark, table, spark.range(1).schema, str(tmp_path / "out"), str(tmp_path / "state")).awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 6
