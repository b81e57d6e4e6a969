"""File readers, SQL functions and the strict load, on files written by the tests."""

import json

import pytest
from pyspark.sql import functions as F

from lakeforge.functions import sql_functions
from lakeforge.operators.changes import rewrite_table
from lakeforge.streaming.ingest import StrictLoadError, strict_load


def test_sql_functions_agree(spark):
    sql_functions.register(spark)
    a, b = spark.sql("SELECT distance_to_cafe(-105.0, 39.7), distance_to_cafe_wkt('POINT(-105.0 39.7)')").first()
    assert abs(a - b) < 1e-9 and a > 0
    assert spark.sql("SELECT distance_to_cafe_wkt('nonsense')").first()[0] is None


def test_strict_load_aborts_without_writing(spark, tmp_path):
    good = ('ok.json', '[{"datetime_iso8601": "2025-01-01T00:00:00Z", "user_login": "a"}]')
    bad = ('bad.json', '[{"user_login": "a"}]')
    df = spark.createDataFrame([good, bad], "file_name string, body string")
    target, quarantine = str(tmp_path / "t"), str(tmp_path / "q")
    with pytest.raises(StrictLoadError):
        strict_load(spark, df, target, quarantine)
    assert not (tmp_path / "t").exists()
    assert [tuple(r) for r in spark.read.parquet(quarantine).collect()] == [("bad.json", "bad_time")]
    strict_load(spark, df.where("file_name = 'ok.json'"), target, str(tmp_path / "q2"))
    assert spark.read.parquet(target).count() == 1


def test_failed_rewrite_leaves_the_old_table(spark, tmp_path):
    old = str(tmp_path / "old")
    spark.range(100).write.parquet(old)
    table = spark.read.parquet(old)
    with pytest.raises(Exception, match="stopped half-way"):
        rewrite_table(table.withColumn("id", F.when(F.col("id") == 99, F.raise_error(F.lit("stopped half-way")).cast("long")).otherwise(F.col("id"))), "t")
    assert spark.read.parquet(old).count() == 100
    assert rewrite_table(table.where("id < 10"), "t").count() == 10
    assert spark.read.parquet(old).count() == 100
