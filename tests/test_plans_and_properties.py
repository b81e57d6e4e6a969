"""Plan shape checks and property tests for the join and merge operators."""

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from lakeforge.operators.joins import range_join
from lakeforge.plans import trails
from lakeforge.streaming.merge import merge_batch


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_lookup_is_a_hash_join(spark, small):
    from lakeforge.plans import game_logs as gl
    df = gl.enrich_logs(spark.read.parquet(f"{small}/loaded_logs.parquet"),
                        spark.read.parquet(f"{small}/ip_locations.parquet"))
    plan = plan_text(df)
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_parquet_scans_prune_columns(spark, small):
    from lakeforge.plans import game_logs as gl
    df = gl.rows_per_file(spark.read.parquet(f"{small}/loaded_logs.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<log_file_name:string,log_file_row_id:bigint>" in plan


ranges_st = st.lists(st.tuples(st.integers(0, 400_000), st.integers(0, 150_000)), min_size=1, max_size=12)
points_st = st.lists(st.integers(0, 600_000), min_size=1, max_size=20)


@settings(max_examples=15, deadline=None)
@given(ranges=ranges_st, points=points_st, width=st.sampled_from([1000, 65536]))
def test_bucketed_range_join_equals_theta_join(spark, ranges, points, width):
    r = spark.createDataFrame([(i, lo, lo + span) for i, (lo, span) in enumerate(ranges)], "rid int, lo long, hi long")
    p = spark.createDataFrame([(i, x) for i, x in enumerate(points)], "pid int, x long")
    fast = sorted(tuple(row) for row in range_join(p, r, "x", "lo", "hi", width).select("pid", "rid").collect())
    slow = sorted((i, j) for i, x in enumerate(points) for j, (lo, span) in enumerate(ranges) if lo <= x <= lo + span)
    assert fast == slow


def test_merge_batch_is_idempotent(spark, tmp_path):
    rows = [("f1", 1, datetime(2025, 1, 1, 1), datetime(2025, 1, 1, 0, 0), "login", "a", "0.0.0.5"),
            ("f1", 2, datetime(2025, 1, 1, 1), datetime(2025, 1, 1, 0, 5), "logoff", "a", "0.0.0.5"),
            ("f2", 1, datetime(2025, 1, 2, 1), datetime(2025, 1, 1, 0, 0), "login", "a", "0.0.0.6"),  # same key, later load
            ("f2", 2, datetime(2025, 1, 2, 1), datetime(2025, 1, 1, 0, 9), "login", None, "0.0.0.5")]
    logs = spark.createDataFrame(rows, "log_file_name string, log_file_row_id long, load_ltz timestamp, "
                                       "datetime_iso8601 timestamp_ntz, user_event string, user_login string, ip_address string")
    locs = spark.createDataFrame([(0, 10, "C", "R", "X", "UTC")],
                                 "start_ip_int long, end_ip_int long, city string, region string, country string, timezone string")
    target = str(tmp_path / "enhanced")
    merge_batch(spark, logs, locs, target)
    first = sorted((tuple(r) for r in spark.read.parquet(target).collect()), key=repr)
    merge_batch(spark, logs, locs, target)
    again = sorted((tuple(r) for r in spark.read.parquet(target).collect()), key=repr)
    assert first == again and len(first) == 3
    assert [r for r in first if r[1] == "a" and r[2] == "login"][0][0] == "0.0.0.5"
