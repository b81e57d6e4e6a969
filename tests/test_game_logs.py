"""Game-log jobs against SQL stating their expected results, plus edge cases built in the test."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakeforge.plans import game_log_jobs as jobs
from lakeforge.plans import game_log_sql as sql
from lakeforge.plans import game_logs as gl
from support import assert_same, duckdb_over

CASES = [
    (jobs.enrich_game_logs, sql.ENRICHED_LOGS),
    (jobs.snapshot_logs_enhanced, sql.ENRICHED_LOGS),
    (jobs.delete_gamer_events, sql.ENHANCED_WITHOUT_GAMER),
    (jobs.session_lengths, sql.SESSION_LENGTHS),
    (jobs.session_heatmap, sql.SESSION_HEATMAP),
    (jobs.session_band_counts, sql.SESSION_BAND_COUNTS),
    (jobs.longest_sessions, sql.LONGEST_SESSIONS),
    (jobs.gamer_session_summary, sql.GAMER_SESSION_SUMMARY),
    (jobs.gamer_cities, sql.GAMER_CITIES),
    (jobs.time_of_day_tally, sql.TIME_OF_DAY_TALLY),
    (jobs.gamer_timelines, sql.GAMER_TIMELINES),
    (jobs.enhanced_rows_by_zone, sql.ENHANCED_ROWS_BY_ZONE),
    (jobs.daily_country_activity, sql.DAILY_COUNTRY_ACTIVITY),
    (jobs.gamer_roaming, sql.GAMER_ROAMING),
    (jobs.ip_keys, sql.IP_KEYS),
    (jobs.ip_range_matches, sql.IP_RANGE_MATCHES),
    (jobs.unlocated_log_rows, sql.UNLOCATED_LOG_ROWS),
    (jobs.gamer_event_search, sql.GAMER_EVENT_SEARCH),
    (jobs.rows_per_log_file, sql.ROWS_PER_LOG_FILE),
    (jobs.duplicate_log_loads, sql.DUPLICATE_LOG_LOADS),
    (jobs.pending_log_rows, sql.PENDING_LOG_ROWS),
    (jobs.resent_log_files, sql.RESENT_LOG_FILES),
    (jobs.raw_log_search, sql.RAW_LOG_SEARCH),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, small, job, query):
    assert_same(job(spark, small), duckdb_over(small), query)


def test_ipv4_edge_cases(spark):
    from lakeforge.functions.network import ipv4_to_int
    rows = [("0.0.0.0", 0), ("255.255.255.255", 4294967295), ("001.2.3.4", 16909060),
            (" 1.2.3.4", None), ("1.2.3", None), ("256.1.1.1", None), ("::1", None), ("", None),
            ("1.2.3.4.5", None), ("a.b.c.d", None), (None, None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "ip string")
    got = [r[0] for r in df.select(ipv4_to_int("ip")).collect()]
    assert got == [r[1] for r in rows]


def test_range_lookup_ends_gaps_and_overlaps(spark):
    logs = spark.createDataFrame([
        ("0.0.255.255", "a", "login", datetime(2025, 1, 1, 10, 0), 1),   # end of a range that spans a block
        ("0.1.0.0", "a", "logoff", datetime(2025, 1, 1, 11, 0), 2),      # inside two overlapping ranges
        ("0.2.0.0", "b", "login", datetime(2025, 1, 1, 12, 0), 3),       # in a gap
    ], "ip_address string, user_login string, user_event string, datetime_iso8601 timestamp_ntz, n int")
    locs = spark.createDataFrame([
        (65000, 65536 + 10, "X", "R", "C", "UTC"),
        (65536, 65536 + 5, "Y", "R", "C", "Asia/Kathmandu"),
    ], "start_ip_int bigint, end_ip_int bigint, city string, region string, country string, timezone string")
    out = gl.enrich_logs(logs, locs, carry=["n"]).select("n", "city", "game_event_ltz", "tod_name").collect()
    got = sorted((r.n, r.city) for r in out)
    assert got == [(1, "X"), (2, "X"), (2, "Y")]
    kath = [r for r in out if r.city == "Y"][0]
    assert kath.game_event_ltz == datetime(2025, 1, 1, 16, 45)
    assert kath.tod_name == "Mid-afternoon"


def test_minute_boundaries_and_bands(spark):
    from lakeforge.functions.timeutil import minutes_between, session_band
    df = spark.createDataFrame([(datetime(2025, 1, 1, 10, 0, 59), datetime(2025, 1, 1, 10, 1, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(minutes_between("a", "b")).first()[0] == 1
    bands = spark.createDataFrame([(9,), (10,), (39,), (40,), (41,)], "m int") \
        .select(session_band("m")).collect()
    assert [r[0] for r in bands] == ["< 10 mins", "10 to 19 mins", "30 to 39 mins", "> 40 mins", "> 40 mins"]


def test_sessions_cross_chunks_and_single_event(spark):
    enhanced = spark.createDataFrame([
        ("g", datetime(2025, 1, 1, 10, 0), "Mid-morning"),
        ("g", datetime(2025, 1, 1, 13, 30), "Early afternoon"),   # several hour chunks later
        ("g", datetime(2025, 1, 1, 13, 30), "Early afternoon"),   # tied time
        ("h", datetime(2025, 1, 2, 0, 0), "Late at night"),
        (None, datetime(2025, 1, 2, 0, 0), "Late at night"),
        (None, datetime(2025, 1, 2, 0, 9), "Late at night"),
    ], "gamer_name string, game_event_ltz timestamp_ntz, tod_name string")
    rows = sorted(gl.session_lengths(enhanced).collect(), key=lambda r: (str(r.gamer_name), r.login, r.game_session_length))
    got = [(r.gamer_name, r.game_session_length, r.logout is None) for r in rows]
    assert got == [(None, 9, False), (None, 0, True), ("g", 210, False), ("g", 0, False), ("g", 0, True),
                   ("h", 0, True)]
