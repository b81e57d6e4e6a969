"""Time parsing, local time and duration expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time texts: '2025-01-31 23:59:59.123' and '2025-01-31T23:59:59Z'.
SPACE_MILLIS_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"
ISO_ZULU_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"

# Local hour of day to its label, as the dashboard groups the day.
TIME_OF_DAY_LABELS = [
    (0, 2, "Late at night"),
    (3, 5, "Toward morning"),
    (6, 8, "Early morning"),
    (9, 10, "Mid-morning"),
    (11, 12, "Late morning"),
    (13, 14, "Early afternoon"),
    (15, 16, "Mid-afternoon"),
    (17, 18, "Late afternoon"),
    (19, 20, "Early evening"),
    (21, 23, "Late evening"),
]

# Session length bands: (exclusive upper bound in minutes, label); longer is the last label.
SESSION_BANDS = [
    (10, "< 10 mins"),
    (20, "10 to 19 mins"),
    (30, "20 to 29 mins"),
    (40, "30 to 39 mins"),
]
LONGEST_BAND = "> 40 mins"

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Zone-less UTC wall time from either accepted text form; other text gives NULL.

    The session zone is UTC (see ``session.build_session``), so the parsed
    instant converts to the same wall clock without a zone shift.
    """
    s = _col(text)
    spaced = F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss.SSS"))
    zulu = F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))
    parsed = F.when(s.rlike(SPACE_MILLIS_SHAPE), spaced).when(s.rlike(ISO_ZULU_SHAPE), zulu)
    return parsed.cast("timestamp_ntz")


def local_time(utc_wall: Column | str, zone: Column | str) -> Column:
    """UTC wall time shown as wall time in a per-row IANA zone; NULL zone gives NULL."""
    return F.convert_timezone(F.lit("UTC"), _col(zone), _col(utc_wall))


def wall_time(instant: Column | str, zone: str) -> Column:
    """An instant as the wall clock of ``zone`` shows it, with that zone's daylight saving."""
    return F.from_utc_timestamp(_col(instant), zone).cast("timestamp_ntz")


def epoch_hour(ts: Column | str) -> Column:
    """Number of the UTC hour that holds a zone-less time, counted from 1970."""
    return F.timestamp_diff("HOUR", F.expr(EPOCH_NTZ), F.date_trunc("hour", _col(ts)).cast("timestamp_ntz"))


def hour_start(number: Column | str) -> Column:
    """Zone-less time at which an hour counted from 1970 begins."""
    return F.timestamp_add("HOUR", _col(number), F.expr(EPOCH_NTZ))


def epoch_minutes(ts: Column | str) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a zone-less time."""
    return F.timestamp_diff("MINUTE", F.expr(EPOCH_NTZ), _col(ts))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from start to end (10:00:59 to 10:01:01 is 1)."""
    return epoch_minutes(end) - epoch_minutes(start)


def time_of_day(hour: Column | str) -> Column:
    """Dashboard label for an hour of day 0-23."""
    h = _col(hour)
    expr = None
    for low, high, label in TIME_OF_DAY_LABELS:
        cond = h.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def session_band(minutes: Column | str) -> Column:
    """Length band of a session in minutes; exactly 40 falls in the last band."""
    m = _col(minutes)
    expr = None
    for bound, label in SESSION_BANDS:
        expr = F.when(m < bound, F.lit(label)) if expr is None else expr.when(m < bound, F.lit(label))
    return expr.otherwise(F.lit(LONGEST_BAND))


def millis_text(ts: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS.fff' text of a zone-less time."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss.SSS")
