"""Load register, dashboard refresh, players by hour, delivery gaps and resent rows.  All rows written here are made up for the tests."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lakeforge.functions.timeutil import LONGEST_BAND, SESSION_BANDS
from lakeforge.operators.windows import with_next
from lakeforge.plans import game_log_jobs as jobs
from lakeforge.plans import game_log_sql as sql
from lakeforge.plans import game_logs as gl
from lakeforge.session import fresh_location
from lakeforge.sources.tables import read_table
from lakeforge.streaming import dashboard, load_runs
from lakeforge.streaming.ingest import typed_load
from support import assert_same, data_folder, duckdb_over, normalized

JOBS = {jobs.players_online_by_hour: sql.PLAYERS_ONLINE_BY_HOUR, jobs.log_delivery_gaps: sql.LOG_DELIVERY_GAPS,
        jobs.resent_rows_loaded: sql.RESENT_ROWS_LOADED, jobs.gamer_retention: sql.GAMER_RETENTION}
LOGS = "log_file_name string, log_file_row_id long, load_ltz timestamp, datetime_iso8601 timestamp_ntz, user_event string, user_login string, ip_address string"
NOON = datetime(2025, 1, 1, 12)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, scale, job):
    assert assert_same(job(spark, data_folder(scale)), duckdb_over(data_folder(scale)), JOBS[job]) > 0


def log(name, row, event, who, at, loaded=NOON):
    return (name, row, loaded, at, event, who, "1.2.3.4")


def test_long_and_touching_stays(spark):
    rows = [log("a", 1, "login", "ann", datetime(2015, 1, 1, 0, 30)), log("a", 2, "logoff", "ann", datetime(2025, 1, 1, 12, 10)),
            log("a", 3, "login", "ann", datetime(2025, 1, 1, 12, 10)), log("a", 4, "logoff", "ann", datetime(2025, 1, 1, 13)),
            log("a", 5, "login", "bob", datetime(2025, 1, 1, 12, 5)), log("a", 6, "login", "bob", datetime(2025, 1, 1, 12, 6)),
            log("a", 7, "logoff", "bob", datetime(2025, 1, 1, 12, 7)), log("a", 8, "logoff", None, NOON), log("a", 1, "login", "cy", NOON)]
    got = {r.hour_start: (r.players, r.arrivals) for r in gl.players_by_hour(spark.createDataFrame(rows, LOGS)).collect()}
    # At 12:10 ann's 'login' sorts before the 'logoff' of the same time, so the first login is followed by a login.
    assert got == {datetime(2025, 1, 1, 12): (2, 2)}
    rows[2] = log("a", 3, "login", "ann", datetime(2025, 1, 1, 12, 11))
    got = {r.hour_start: (r.players, r.arrivals) for r in gl.players_by_hour(spark.createDataFrame(rows, LOGS)).collect()}
    hours = (datetime(2025, 1, 1, 13) - datetime(2015, 1, 1)) // timedelta(hours=1) + 1
    assert len(got) == hours and got[datetime(2020, 2, 29, 5)] == (1, 0)
    assert got[datetime(2025, 1, 1, 12)] == (2, 2) and got[datetime(2025, 1, 1, 13)] == (1, 0) and got[datetime(2015, 1, 1)] == (1, 1)


def test_gaps_over_daylight_saving(spark):
    # Clocks in Denver go from 02:00 to 03:00 on 9 March 2025, which is 09:00 UTC.
    times = [datetime(2025, 3, 9, 8, 50), datetime(2025, 3, 9, 9, 0), datetime(2025, 3, 9, 9, 10, 0, 1), datetime(2025, 3, 9, 9, 10, 0, 1)]
    files = spark.createDataFrame([(str(i), t) for i, t in enumerate(times)] + [("x", None)], "file_name string, delivered_at timestamp")
    assert [tuple(r)[2:] for r in gl.delivery_gaps(files).collect()] == [(datetime(2025, 3, 9, 3), datetime(2025, 3, 9, 3, 10, 0, 1), 600)]
    got = gl.delivery_gaps(files, minutes=9).orderBy("gap_start").first()
    assert (got.gap_start_local, got.gap_end_local, got.gap_seconds) == (datetime(2025, 3, 9, 1, 50), datetime(2025, 3, 9, 3), 600)


def test_resent_rows(spark):
    later = NOON + timedelta(hours=1)
    rows = [log("b", 1, "login", None, NOON), log("b", 2, "", "x", NOON), log("b", 1, "login", None, NOON, later), log("a", 2, "", "x", NOON, later),
            log("a", 1, "login", None, NOON, later), log("c", 1, None, "login", NOON), log("d", 2, None, "x", NOON), log("d", 1, "login", None, NOON)]
    got = gl.resent_rows(spark.createDataFrame(rows, LOGS)).collect()
    assert Counter((r.log_file_name, r.log_file_row_id, r.original_file_name) for r in got) == Counter([("a", 1, "b"), ("a", 2, "b")])


def files(spark, *rows):
    return spark.createDataFrame([(name, NOON, body) for name, body in rows], "file_name string, delivered_at timestamp, body string")


def test_register_tries_rejected_files_again(spark):
    home = fresh_location(spark, "loads")
    good, bad = '[{"user_login": "a"}, 5, {"user_login": "b"}]', '[{"user_login": "a"'
    first = files(spark, ("good", good), ("empty", "[]"), ("bad", bad))
    assert load_runs.load_new_run(spark, first, home) == 1
    assert load_runs.load_new_run(spark, first, home) is None
    # A run that stopped before its files were entered: what it wrote does not count.
    typed_load(first).write.parquet(load_runs.run_folder(home, "logs", 2))
    second = files(spark, ("good", good), ("empty", "[]"), ("bad", good), ("worse", "{}"))
    assert load_runs.load_new_run(spark, second, home) == 3
    assert load_runs.load_new_run(spark, second, home) is None
    got = {r.file_name: tuple(r)[1:] for r in load_runs.file_states(spark, home).collect()}
    assert got == {"good": ("loaded", 1, 2), "empty": ("loaded", 1, 0), "bad": ("loaded", 3, 2), "worse": ("rejected", None, 0)}
    rows = load_runs.read_runs(spark, home, "logs", LOGS)
    assert Counter(r.log_file_name for r in rows.collect()) == {"good": 2, "bad": 2}


def counted_in_turn(events):
    """Dashboard cells from a plain walk over each gamer's events."""
    gamers, cells = defaultdict(list), defaultdict(lambda: [0, set(), 0])
    for e in events:
        gamers[e.gamer_name].append(e)
    for name, mine in gamers.items():
        mine.sort(key=lambda e: (e.game_event_ltz, e.game_event_utc, e.game_event_name is None, e.game_event_name or ""))
        for a, b in zip(mine, mine[1:]):
            minutes = (b.game_event_ltz.replace(second=0, microsecond=0) - a.game_event_ltz.replace(second=0, microsecond=0)) // timedelta(minutes=1)
            cell = cells[a.country, a.tod_name, next((label for bound, label in SESSION_BANDS if minutes < bound), LONGEST_BAND)]
            cell[0], cell[2] = cell[0] + 1, cell[2] + minutes
            cell[1].add(name)
    return Counter((*k, n, len(who - {None}), minutes) for k, (n, who, minutes) in cells.items())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_dashboard_in_steps_equals_one_run(spark, scale):
    folder = data_folder(scale)
    deliveries, locations = read_table(spark, folder, "log_deliveries"), read_table(spark, folder, "ip_locations")
    home = fresh_location(spark, "audience")
    for cut in ("2025-01-20", "2025-02-25", "2025-06-01", "2025-06-01"):
        last = dashboard.refresh_dashboard(spark, deliveries.where(F.col("delivered_at") < F.lit(cut).cast("timestamp")), locations, home)
    assert last is None
    loaded = typed_load(deliveries).drop("load_ltz") \
        .join(deliveries.select(F.col("file_name").alias("log_file_name"), F.col("delivered_at").alias("load_ltz")), "log_file_name")
    want = counted_in_turn(gl.enhanced_table(loaded, locations).collect())
    assert normalized(dashboard.dashboard(spark, home).collect()) == want
    assert normalized(jobs.refresh_audience_dashboard(spark, folder).collect()) == want


def test_next_rows_over_chunks(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", None, "b"]), rng.randrange(60)) for _ in range(200)]
    got = with_next(spark.createDataFrame(rows, "k string, v int"), ["k"], {"v": F.col("v")}, F.floor(F.col("v") / 7)).collect()
    want = Counter()
    for key in ("a", None, "b"):
        mine = sorted(v for k, v in rows if k == key)
        want.update((key, v, after) for v, after in zip(mine, [*mine[1:], None]))
    assert Counter((r.k, r.v, r.next and r.next.v) for r in got) == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_missed_events_are_located_later(spark, scale):
    folder = data_folder(scale)
    logs, locations = read_table(spark, folder, "loaded_logs"), read_table(spark, folder, "ip_locations")
    stored = fresh_location(spark, "logs_enhanced")
    before = gl.enhanced_table(logs, locations.where("join_key % 2 = 0"))
    before.write.parquet(stored)
    first = normalized(gl.add_missed_events(spark, stored, logs, locations).collect())
    again = gl.add_missed_events(spark, stored, logs, locations)
    assert normalized(again.collect()) == first
    assert normalized(again.where("NOT added_later").drop("added_later").collect()) == normalized(before.collect())
    assert assert_same(again.select(*gl.MERGE_KEY, "added_later"), duckdb_over(folder), sql.EVENTS_LOCATED_LATER) > 0
