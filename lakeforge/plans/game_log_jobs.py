"""Game-audience jobs over a folder of tables.

Each job takes a session and the folder holding ``loaded_logs``,
``log_deliveries`` and ``ip_locations`` and returns the job's result
DataFrame.  Jobs that persist a table write it to a new folder under the
session's checkpoint root and return the table as read back.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from ..operators.changes import rewrite_table, snapshot
from ..session import fresh_location
from ..sources.tables import read_table
from . import game_logs as gl


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loaded_logs")


def _deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_deliveries")


def _locations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ip_locations")


def _enhanced(spark: SparkSession, folder: str) -> DataFrame:
    return gl.enhanced_table(_logs(spark, folder), _locations(spark, folder))


def parse_game_logs(spark: SparkSession, folder: str) -> DataFrame:
    return gl.parse_game_logs(_deliveries(spark, folder))


def feed_version_counts(spark: SparkSession, folder: str) -> DataFrame:
    return gl.feed_version_counts(_deliveries(spark, folder))


def strict_log_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Load all files or, when some fail, none; return the quarantine table of failing files."""
    from ..streaming.ingest import StrictLoadError, strict_load
    quarantine = fresh_location(spark, "log_quarantine")
    with suppress(StrictLoadError):
        strict_load(spark, _deliveries(spark, folder), fresh_location(spark, "loaded_logs"), quarantine)
    return spark.read.parquet(quarantine)


def raw_log_search(spark: SparkSession, folder: str, text: str = "User_Login") -> DataFrame:
    return gl.raw_search(_deliveries(spark, folder), text)


def resent_log_files(spark: SparkSession, folder: str) -> DataFrame:
    return gl.resent_files(_deliveries(spark, folder))


def log_stage_tallies(spark: SparkSession, folder: str) -> DataFrame:
    return gl.stage_tallies(_deliveries(spark, folder), _locations(spark, folder))


def gamer_event_search(spark: SparkSession, folder: str, text: str = "nightowl") -> DataFrame:
    return gl.gamer_event_search(_logs(spark, folder), text)


def rows_per_log_file(spark: SparkSession, folder: str) -> DataFrame:
    return gl.rows_per_file(_logs(spark, folder))


def duplicate_log_loads(spark: SparkSession, folder: str) -> DataFrame:
    return gl.duplicate_loads(_logs(spark, folder))


def pending_log_rows(spark: SparkSession, folder: str,
                     cutoff: str = "2025-03-01 00:00:00") -> DataFrame:
    return gl.pending_rows(_logs(spark, folder), cutoff)


def ip_keys(spark: SparkSession, folder: str) -> DataFrame:
    return gl.ip_keys(_logs(spark, folder))


def ip_range_matches(spark: SparkSession, folder: str) -> DataFrame:
    return gl.ip_range_matches(_logs(spark, folder), _locations(spark, folder))


def unlocated_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    return gl.unlocated_rows(_logs(spark, folder), _locations(spark, folder))


def enrich_game_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the enriched rows as the enhanced table's new contents and return it."""
    location = fresh_location(spark, "logs_enhanced")
    gl.enrich_logs(_logs(spark, folder), _locations(spark, folder)).write.parquet(location)
    return spark.read.parquet(location)


def snapshot_logs_enhanced(spark: SparkSession, folder: str) -> DataFrame:
    """Copy of the enhanced table that later changes to the original do not reach."""
    original = fresh_location(spark, "logs_enhanced")
    gl.enrich_logs(_logs(spark, folder), _locations(spark, folder)).write.parquet(original)
    return snapshot(spark, spark.read.parquet(original), fresh_location(spark, "logs_enhanced_backup"))


def delete_gamer_events(spark: SparkSession, folder: str, gamer: str = "nightowl_prime") -> DataFrame:
    """Rewrite the enhanced table without one gamer's rows and return it."""
    location = fresh_location(spark, "logs_enhanced")
    _enhanced(spark, folder).write.parquet(location)
    return rewrite_table(gl.delete_gamer(spark.read.parquet(location), gamer), "logs_enhanced")


def session_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return gl.session_lengths(_enhanced(spark, folder)).orderBy("game_session_length", ascending=False)


def session_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return gl.session_heatmap(_enhanced(spark, folder))


def session_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    return gl.session_band_counts(_enhanced(spark, folder))


def longest_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return gl.longest_sessions(_enhanced(spark, folder), 10)


def gamer_session_summary(spark: SparkSession, folder: str) -> DataFrame:
    return gl.gamer_session_summary(_enhanced(spark, folder))


def gamer_cities(spark: SparkSession, folder: str) -> DataFrame:
    return gl.gamer_cities(_enhanced(spark, folder))


def time_of_day_tally(spark: SparkSession, folder: str) -> DataFrame:
    return gl.time_of_day_tally(_enhanced(spark, folder))


def gamer_timelines(spark: SparkSession, folder: str) -> DataFrame:
    return gl.gamer_timelines(_enhanced(spark, folder))


def enhanced_rows_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    return gl.rows_by_zone(_enhanced(spark, folder))


def daily_country_activity(spark: SparkSession, folder: str) -> DataFrame:
    return gl.daily_country_activity(_enhanced(spark, folder))


def load_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivered file once into a new typed log table, run twice to show a
    rerun adds nothing, and return the table."""
    from ..streaming.ingest import load_new_files
    target = fresh_location(spark, "loaded_logs")
    quarantine = fresh_location(spark, "log_quarantine")
    deliveries = _deliveries(spark, folder)
    load_new_files(spark, deliveries, target, quarantine)
    load_new_files(spark, deliveries, target, quarantine)
    return spark.read.parquet(target)


def gamer_roaming(spark: SparkSession, folder: str) -> DataFrame:
    return gl.gamer_roaming(_enhanced(spark, folder))


def players_online_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return gl.players_by_hour(_logs(spark, folder))


def log_delivery_gaps(spark: SparkSession, folder: str, minutes: float = 10, zone: str = "America/Denver") -> DataFrame:
    return gl.delivery_gaps(_deliveries(spark, folder), minutes, zone)


def resent_rows_loaded(spark: SparkSession, folder: str) -> DataFrame:
    return gl.resent_rows(_logs(spark, folder))


def refresh_audience_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Bring a new dashboard up to all delivered files and return it."""
    from ..streaming.dashboard import dashboard, refresh_dashboard
    home = fresh_location(spark, "audience")
    refresh_dashboard(spark, _deliveries(spark, folder), _locations(spark, folder), home)
    return dashboard(spark, home)


def gamer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return gl.gamer_retention(_logs(spark, folder))
