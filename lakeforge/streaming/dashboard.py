"""The audience dashboard, kept current from newly delivered files alone.

The dashboard counts sessions by country, time of day and length.  New events can only change the sessions
of their own gamers, so a refresh counts these gamers' sessions with and without the new events and adds
the difference to the last dashboard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeutil import epoch_minutes, minutes_between, session_band
from ..operators.windows import with_next
from ..plans.game_logs import ENHANCED_COLUMNS, MERGE_KEY, MERGE_PREFERENCE, SESSION_CHUNK_MINUTES, dedupe_enhanced, enrich_logs
from .load_runs import RUN, finished_runs, load_new_run, read_runs, run_folder

ENHANCED_SCHEMA = ", ".join(f"{c} {'timestamp_ntz' if c in ('game_event_utc', 'game_event_ltz') else 'string'}" for c in ENHANCED_COLUMNS)
CELL = ["country", "tod_name", "session_length"]
MEASURES = ["sessions", "gamers", "total_minutes"]
DASHBOARD_SCHEMA = ", ".join([*[f"{c} string" for c in CELL], *[f"{c} bigint" for c in MEASURES]])


def session_cells(enhanced: DataFrame) -> DataFrame:
    """Sessions, distinct named gamers and minutes by country, time of day and length of the session.

    A session runs from an event to the gamer's next one in local time; at one local time the earlier
    UTC time, then the event's name decides.
    """
    order = {"ltz": F.col("game_event_ltz"), "utc": F.col("game_event_utc"), "unnamed": F.col("game_event_name").isNull(), "name": F.col("game_event_name")}
    chunk = F.floor(epoch_minutes("game_event_ltz") / SESSION_CHUNK_MINUTES)
    minutes = minutes_between(F.col("game_event_ltz"), F.col("next.ltz"))
    sessions = with_next(enhanced, ["gamer_name"], order, chunk).where(F.col("next").isNotNull()) \
        .select("gamer_name", "country", "tod_name", session_band(minutes).alias("session_length"), minutes.alias("minutes"))
    per_gamer = sessions.groupBy("gamer_name", *CELL).agg(F.count(F.lit(1)).alias("n"), F.sum("minutes").alias("minutes"))
    return per_gamer.groupBy(*CELL).agg(F.sum("n").alias("sessions"), F.count("gamer_name").alias("gamers"), F.sum("minutes").alias("total_minutes"))


def merge_events(spark: SparkSession, locations: DataFrame, home: str, run: int) -> DataFrame:
    """Write the run's located events whose merge key is new, and return them."""
    logs = spark.read.parquet(run_folder(home, "logs", run))
    events = dedupe_enhanced(enrich_logs(logs, locations, carry=MERGE_PREFERENCE)).select(*ENHANCED_COLUMNS)
    first, last = logs.agg(F.min("datetime_iso8601"), F.max("datetime_iso8601")).first()
    if first is not None and finished_runs(spark, home):
        # Only events within the run's span of time can have its keys, so older files are skipped in the scan.
        known = read_runs(spark, home, "enhanced", ENHANCED_SCHEMA).where(F.col("game_event_utc").between(F.lit(first), F.lit(last)))
        same = [events[k].eqNullSafe(known[k]) for k in MERGE_KEY]
        events = events.join(known, same, "left_anti")
    events.write.parquet(run_folder(home, "enhanced", run))
    return spark.read.parquet(run_folder(home, "enhanced", run))


def refresh_dashboard(spark: SparkSession, deliveries: DataFrame, locations: DataFrame, home: str) -> int | None:
    """Load new files, locate and merge their events, and write the next dashboard; returns the run's number.

    All tables live under ``home`` and change together when the run is entered in the register.  Without new
    files nothing is written.
    """
    def derive(run: int) -> None:
        new = merge_events(spark, locations, home, run)
        touched = new.select(F.col("gamer_name").alias("_gamer")).distinct()
        before = read_runs(spark, home, "enhanced", ENHANCED_SCHEMA).drop(RUN) \
            .join(touched, F.col("gamer_name").eqNullSafe(F.col("_gamer")), "left_semi")
        gone = session_cells(before).select(*CELL, *[(-F.col(m)).alias(m) for m in MEASURES])
        changed = dashboard(spark, home).unionByName(session_cells(before.unionByName(new))).unionByName(gone)
        totals = changed.groupBy(*CELL).agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES])
        totals.where(F.col("sessions") > 0).write.parquet(run_folder(home, "dashboard", run))

    return load_new_run(spark, deliveries, home, load_time=F.col("delivered_at"), derive=derive)


def dashboard(spark: SparkSession, home: str) -> DataFrame:
    """The dashboard as the last finished run left it."""
    latest = max(finished_runs(spark, home), default=0)
    return read_runs(spark, home, "dashboard", DASHBOARD_SCHEMA).where(F.col(RUN) == latest).drop(RUN)
