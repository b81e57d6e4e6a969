"""Steps that sort wide rows run in four times the usual number of partitions.  All rows are made up for the tests."""

from datetime import datetime

from lakeforge.operators.changes import merge_insert, rewrite_table
from lakeforge.operators.windows import deal_finely
from lakeforge.plans import game_logs as gl
from lakeforge.plans import orders as od
from lakeforge.streaming.merge import merge_batch

NOON = datetime(2025, 1, 1, 12)


def fine_parts(spark):
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_enhanced_table(spark):
    logs = spark.createDataFrame([("f", i, NOON, NOON, "login", "ann", "1.0.0.7") for i in (2, 1)],
                                 "log_file_name string, log_file_row_id long, load_ltz timestamp, datetime_iso8601 timestamp_ntz, user_event string, user_login string, ip_address string")
    places = rewrite_table(spark.createDataFrame([(16777216, 16777471, "Perth", "WA", "Australia", "Australia/Perth")],
                                                 "start_ip_int long, end_ip_int long, city string, region string, country string, timezone string"), "places")
    table = gl.enhanced_table(logs, places)
    assert [(r.gamer_name, r.city) for r in table.collect()] == [("ann", "Perth")]
    assert table.rdd.getNumPartitions() == fine_parts(spark)


def test_merge_adds_one_file_for_a_date(spark, tmp_path):
    logs = spark.createDataFrame([("f", i, NOON, NOON.replace(minute=i), "login", "ann", "1.0.0.7") for i in range(40)],
                                 "log_file_name string, log_file_row_id long, load_ltz timestamp, datetime_iso8601 timestamp_ntz, user_event string, user_login string, ip_address string")
    places = spark.createDataFrame([(16777216, 16777471, "Perth", "WA", "Australia", "Australia/Perth")],
                                   "start_ip_int long, end_ip_int long, city string, region string, country string, timezone string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        merge_batch(spark, logs, places, str(tmp_path / "enhanced"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    table = spark.read.parquet(str(tmp_path / "enhanced"))
    assert table.count() == 40 and len(table.inputFiles()) == 1


def test_session_lengths(spark):
    events = spark.createDataFrame([("ann", NOON), ("ann", NOON.replace(hour=14)), (None, NOON)], "gamer_name string, game_event_ltz timestamp_ntz")
    sessions = gl.session_lengths(events)
    assert sorted(r.game_session_length for r in sessions.collect()) == [0, 0, 120]
    assert sessions.rdd.getNumPartitions() == fine_parts(spark)


def test_order_intake(spark, monkeypatch):
    numbered = []
    assign = od.assign_ids
    monkeypatch.setattr(od, "assign_ids", lambda df, *args, **options: numbered.append(df.rdd.getNumPartitions()) or assign(df, *args, **options))
    picks = spark.createDataFrame([(1, "kiwi", "ann"), (1, "fig", "ann"), (2, "fig", None)], "pick_key long, ingredient string, name_on_order string")
    assert sorted((r.order_uid, r.ingredients) for r in od.build_orders(picks).collect()) == [(1, "fig kiwi "), (3, "fig ")]
    assert numbered == [fine_parts(spark)]


def test_merge_insert_shuffles_rows_once(spark):
    stored = spark.createDataFrame([(None, 1), ("ann", 2)], "name string, n int")
    source = spark.createDataFrame([(None, 1, "a"), (None, 2, "b"), ("ann", 1, "c"), ("ann", 1, "c"), ("ann", 2, "d")], "name string, n long, rest string")
    new = merge_insert(stored, source, ["name", "n"], null_safe=True)
    assert new.schema == source.schema
    assert sorted((r.name or "", r.n, r.rest) for r in new.collect()) == [("", 2, "b"), ("ann", 1, "c"), ("ann", 1, "c")]
    again = deal_finely(new.withColumnRenamed("name", "login"), "login", "n")
    assert again._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert again.rdd.getNumPartitions() == fine_parts(spark)
