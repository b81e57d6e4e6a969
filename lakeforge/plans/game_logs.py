"""Game audience: delivered JSON logs to typed rows, located and local-time events,
and the dashboard measures built on them.

Flow: delivered files -> typed log rows -> enriched rows (IPv4 range lookup,
local time, day and time-of-day labels) -> the enhanced table (one row per
gamer, UTC time and event) -> sessions and tallies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import documents as doc
from ..functions.network import BLOCK_SIZE, ipv4_block, ipv4_to_int
from ..functions.timeutil import (epoch_hour, epoch_minutes, hour_start, local_time, millis_text, minutes_between,
                                  parse_event_time, session_band, time_of_day, wall_time)
from ..operators.aggregates import ordered_listagg
from ..operators.changes import add_column, delete_where, keep_first, merge_insert
from ..operators.joins import range_join
from ..operators.windows import deal_finely, with_next

LOG_COLUMNS = ["log_file_name", "log_file_row_id", "load_ltz", "datetime_iso8601",
               "user_event", "user_login", "ip_address"]
ENHANCED_COLUMNS = ["ip_address", "gamer_name", "game_event_name", "game_event_utc", "city",
                    "region", "country", "gamer_ltz_name", "game_event_ltz", "dow_name", "tod_name"]
MERGE_KEY = ["gamer_name", "game_event_utc", "game_event_name"]
# Source order deciding which of several rows with one merge key is kept.
MERGE_PREFERENCE = ["load_ltz", "log_file_name", "log_file_row_id", "start_ip_int"]

# Minutes per chunk when splitting one gamer's events across tasks.
SESSION_CHUNK_MINUTES = 60
TIMELINE_CHUNK_MINUTES = 1440


# ---------------------------------------------------------------- delivered files

def delivery_elements(deliveries: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Every element of every body that parses as a JSON array without repeated keys.

    Columns: file_name, pos (from 1), elem (variant), and those of ``carry``.
    """
    arr = doc.array_elements(doc.parse_document("body"))
    return deliveries.select("file_name", *carry, F.posexplode(arr).alias("pos0", "elem")) \
        .select("file_name", (F.col("pos0") + 1).cast("bigint").alias("pos"), "elem", *carry)


def _record_columns(elem: Column) -> list[Column]:
    return [
        parse_event_time(doc.field(elem, "$.datetime_iso8601")).alias("datetime_iso8601"),
        doc.field(elem, "$.user_event").alias("user_event"),
        doc.field(elem, "$.user_login").alias("user_login"),
        doc.field(elem, "$.ip_address").alias("ip_address"),
    ]


def typed_log_rows(deliveries: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Typed rows of every object element, with file name and position (no load time)."""
    e = delivery_elements(deliveries, carry).where(doc.is_object("elem"))
    return e.select(F.col("file_name").alias("log_file_name"),
                    F.col("pos").alias("log_file_row_id"), *_record_columns(F.col("elem")), *carry)


def parse_game_logs(deliveries: DataFrame) -> DataFrame:
    """Records of the newer feed: object elements whose ip_address holds a value."""
    e = delivery_elements(deliveries).where(doc.is_object("elem") & doc.has_value("elem", "$.ip_address"))
    cols = _record_columns(F.col("elem"))
    return e.select(cols[3], cols[1], cols[2], cols[0])


def unparsable_files(deliveries: DataFrame) -> DataFrame:
    """Files whose body is not a JSON array without repeated keys."""
    return deliveries.where(doc.array_elements(doc.parse_document("body")).isNull()) \
        .select("file_name")


def feed_version_counts(deliveries: DataFrame) -> DataFrame:
    """Records per feed version ('new', 'old', 'other') plus unparsable files."""
    e = delivery_elements(deliveries)
    is_obj = doc.is_object("elem")
    feed = F.when(is_obj & doc.has_value("elem", "$.ip_address"), "new") \
        .when(is_obj & doc.has_value("elem", "$.agent"), "old").otherwise("other")
    records = e.select(feed.alias("feed"))
    bad = unparsable_files(deliveries).select(F.lit("unparsed").alias("feed"))
    return records.unionByName(bad).groupBy("feed").agg(F.count(F.lit(1)).alias("records"))


def strict_validation(deliveries: DataFrame) -> DataFrame:
    """Files that would break a strict load, each with its first failing reason."""
    arr = doc.array_elements(doc.parse_document("body"))
    files = deliveries.select("file_name", arr.alias("arr"))
    e = files.select("file_name", F.size("arr").alias("n"),
                     F.explode_outer("arr").alias("elem"))
    is_obj = doc.is_object("elem")
    t = doc.field("elem", "$.datetime_iso8601")
    bad_time = is_obj & (~doc.holds_string("elem", "$.datetime_iso8601") | parse_event_time(t).isNull())
    too_long = is_obj & ((F.length(doc.field("elem", "$.user_login")) > 100)
                         | (F.length(doc.field("elem", "$.user_event")) > 25))
    flags = e.select(
        "file_name", "n",
        (F.col("elem").isNotNull() & ~is_obj).alias("not_object"),
        F.coalesce(bad_time, F.lit(False)).alias("bad_time"),
        F.coalesce(too_long, F.lit(False)).alias("too_long"))
    per_file = flags.groupBy("file_name").agg(
        F.max("n").alias("n"), F.max("not_object").alias("not_object"),
        F.max("bad_time").alias("bad_time"), F.max("too_long").alias("too_long"))
    reason = (F.when(F.col("n").isNull() | (F.col("n") < 0), "unparsable")
              .when(F.col("n") == 0, "empty")
              .when(F.col("not_object"), "not_object")
              .when(F.col("bad_time"), "bad_time")
              .when(F.col("too_long"), "too_long"))
    return per_file.select("file_name", reason.alias("reason")).where(F.col("reason").isNotNull())


def raw_search(deliveries: DataFrame, text: str) -> DataFrame:
    """Files whose raw body contains ``text`` (case-sensitive), with the occurrence count."""
    found = deliveries.where(F.col("body").contains(text))
    n = (F.length("body") - F.length(F.replace(F.col("body"), F.lit(text), F.lit("")))) / F.lit(len(text))
    return found.select("file_name", "delivered_at", n.cast("bigint").alias("matches"))


def resent_files(deliveries: DataFrame) -> DataFrame:
    """Files whose body repeats an earlier delivery byte for byte, with the original.

    Bodies are reduced to a SHA-256 digest and their length before any
    shuffle.  The original of each body is found by a grouped minimum (combined
    map-side, so a body delivered very many times, such as an empty array,
    never gathers in one task) and joined back on the digest.
    """
    keyed = deliveries.select("file_name", "delivered_at",
                              F.sha2(F.col("body"), 256).alias("h"), F.length("body").alias("len"))
    originals = keyed.groupBy("h", "len").agg(
        F.min(F.struct("delivered_at", "file_name")).alias("o"), F.count(F.lit(1)).alias("copies")) \
        .where(F.col("copies") > 1) \
        .select("h", "len", F.col("o.file_name").alias("original_file_name"), F.col("o.delivered_at").alias("_orig_at"))
    j = keyed.join(originals, ["h", "len"]).where(F.col("file_name") != F.col("original_file_name"))
    delay = F.floor((F.unix_micros("delivered_at") - F.unix_micros("_orig_at")) / F.lit(1_000_000))
    return j.select("file_name", "original_file_name", delay.cast("bigint").alias("delay_seconds"))


def delivery_gaps(deliveries: DataFrame, minutes: float = 10, zone: str = "America/Denver") -> DataFrame:
    """Pauses of more than ``minutes`` between consecutive deliveries, also as wall time in ``zone``."""
    arrivals = deliveries.select(F.col("delivered_at").alias("gap_start")).where(F.col("gap_start").isNotNull()).distinct()
    pairs = with_next(arrivals, [], {"at": F.col("gap_start")}, F.floor(F.unix_seconds("gap_start") / 3600))
    micros = F.unix_micros("next.at") - F.unix_micros("gap_start")
    gaps = pairs.where(micros > int(minutes * 60_000_000)).select("gap_start", F.col("next.at").alias("gap_end"), F.floor(micros / F.lit(1_000_000)).alias("gap_seconds"))
    return gaps.select("gap_start", "gap_end", wall_time("gap_start", zone).alias("gap_start_local"), wall_time("gap_end", zone).alias("gap_end_local"), "gap_seconds")


def resent_rows(logs: DataFrame) -> DataFrame:
    """Rows of files whose content was loaded before under another name, with that file's name.

    A file's content is its set of distinct rows, in any order.  It is reduced to a fingerprint that
    combines map-side: the number of distinct rows, and two 64-bit hashes of each combined by XOR.  So neither a
    very long file nor many equal ones gather in one task.
    """
    content = ["log_file_row_id", "datetime_iso8601", "user_event", "user_login", "ip_address"]
    rows = logs.groupBy("log_file_name", *content).agg(F.min("load_ltz").alias("loaded"))
    # NULL and empty text, or a value in the next column, must not hash alike.
    values = [v for c in content for v in (F.col(c).isNull(), F.col(c))]
    files = rows.groupBy("log_file_name").agg(F.min("loaded").alias("loaded"), F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*values)).alias("a"),
                                              F.bit_xor(F.xxhash64(F.lit("b"), *values)).alias("b"))
    originals = files.groupBy("n", "a", "b").agg(F.min(F.struct("loaded", "log_file_name")).alias("first"), F.count(F.lit(1)).alias("files")).where(F.col("files") > 1)
    resent = files.join(originals, ["n", "a", "b"]).select("log_file_name", F.col("first.log_file_name").alias("original_file_name")) \
        .where(F.col("log_file_name") != F.col("original_file_name"))
    return logs.join(resent, "log_file_name").select(*LOG_COLUMNS, "original_file_name")


def stage_tallies(deliveries: DataFrame, locations: DataFrame) -> DataFrame:
    """Files delivered, raw records, parsed records and enriched records, one row each."""
    e = delivery_elements(deliveries).where(doc.is_object("elem"))
    flagged = e.select(doc.holds_string("elem", "$.ip_address").alias("parsed"), "elem")
    counts = flagged.agg(F.count(F.lit(1)).alias("raw"),
                         F.sum(F.col("parsed").cast("bigint")).alias("parsed"))
    parsed = flagged.where("parsed").select(*_record_columns(F.col("elem")))
    enriched = enrich_logs(parsed.select(F.col("ip_address"), F.col("user_login"),
                                         F.col("user_event"), F.col("datetime_iso8601")),
                           locations).agg(F.count(F.lit(1)).alias("row_count"))
    files = deliveries.agg(F.count(F.lit(1)).alias("row_count"))
    return (files.select(F.lit("files").alias("stage"), "row_count")
            .unionByName(counts.select(F.lit("raw").alias("stage"), F.col("raw").alias("row_count")))
            .unionByName(counts.select(F.lit("parsed").alias("stage"),
                                       F.coalesce(F.col("parsed"), F.lit(0)).alias("row_count")))
            .unionByName(enriched.select(F.lit("enriched").alias("stage"), "row_count")))


# ---------------------------------------------------------------- typed log table

def gamer_event_search(logs: DataFrame, text: str) -> DataFrame:
    """Log rows whose login contains ``text`` ignoring case."""
    return logs.where(F.lower("user_login").contains(text.lower())).select(*LOG_COLUMNS)


def rows_per_file(logs: DataFrame) -> DataFrame:
    """Rows and largest row id per source file."""
    return logs.groupBy("log_file_name").agg(F.count(F.lit(1)).alias("row_count"),
                                             F.max("log_file_row_id").alias("max_row_id"))


def duplicate_loads(logs: DataFrame) -> DataFrame:
    """Files with a (file, row id) pair loaded more than once."""
    pairs = logs.groupBy("log_file_name", "log_file_row_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.where(F.col("n") > 1).groupBy("log_file_name").agg(
        F.sum(F.col("n") - 1).cast("bigint").alias("repeated_rows"), F.max("n").alias("loads"))


def pending_rows(logs: DataFrame, cutoff: str) -> DataFrame:
    """Rows loaded after ``cutoff`` (an instant text, UTC); nothing is consumed."""
    return logs.where(F.col("load_ltz") > F.to_timestamp(F.lit(cutoff))).select(*LOG_COLUMNS)


# ---------------------------------------------------------------- addresses

def ip_keys(logs: DataFrame) -> DataFrame:
    """Each distinct address with its integer form and /16 lookup key (NULL when invalid)."""
    ips = logs.where(F.col("ip_address").isNotNull()).select("ip_address").distinct()
    n = ipv4_to_int("ip_address")
    return ips.select("ip_address", n.alias("ip_int"), ipv4_block(n).alias("join_key"))


def _location_columns(locations: DataFrame) -> DataFrame:
    return locations.select("start_ip_int", "end_ip_int", "city", "region", "country", "timezone")


def ip_range_matches(logs: DataFrame, locations: DataFrame) -> DataFrame:
    """Every (distinct valid address, containing range) pair."""
    ips = logs.where(F.col("ip_address").isNotNull()).select("ip_address").distinct() \
        .select("ip_address", ipv4_to_int("ip_address").alias("_ip")).where(F.col("_ip").isNotNull())
    j = range_join(ips, _location_columns(locations), "_ip", "start_ip_int", "end_ip_int", BLOCK_SIZE)
    return j.select("ip_address", "start_ip_int", "end_ip_int", "city", "region", "country", "timezone")


def unlocated_rows(logs: DataFrame, locations: DataFrame) -> DataFrame:
    """Rows that cannot be located, counted by reason: 'null', 'invalid', 'no_range'.

    Rows are first counted per distinct address, so the range lookup runs once
    per address rather than once per row.
    """
    per_ip = logs.groupBy("ip_address").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("_ip", ipv4_to_int("ip_address"))
    valid = per_ip.where(F.col("_ip").isNotNull())
    no_range = range_join(valid, _location_columns(locations), "_ip", "start_ip_int", "end_ip_int",
                          BLOCK_SIZE, how="left_anti").select(F.lit("no_range").alias("reason"), "n")
    other = per_ip.where(F.col("_ip").isNull()).select(
        F.when(F.col("ip_address").isNull(), "null").otherwise("invalid").alias("reason"), "n")
    return other.unionByName(no_range).groupBy("reason").agg(F.sum("n").cast("bigint").alias("row_count"))


# ---------------------------------------------------------------- enrichment

def enrich_logs(logs: DataFrame, locations: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Locate each row's IPv4 address and add place, zone and local-time labels.

    One output row per containing range whose zone is known; rows with no
    event time, an invalid address or no range are dropped.  ``carry`` keeps
    extra input columns (or ``start_ip_int``) beside the eleven outputs.
    """
    rows = logs.where(F.col("datetime_iso8601").isNotNull()) \
        .withColumn("_ip", ipv4_to_int("ip_address")).where(F.col("_ip").isNotNull())
    locs = _location_columns(locations).where(F.col("timezone").isNotNull())
    j = range_join(rows, locs, "_ip", "start_ip_int", "end_ip_int", BLOCK_SIZE)
    ltz = local_time(F.col("datetime_iso8601"), F.col("timezone"))
    out = j.select(
        "ip_address", F.col("user_login").alias("gamer_name"),
        F.col("user_event").alias("game_event_name"),
        F.col("datetime_iso8601").alias("game_event_utc"), "city", "region", "country",
        F.col("timezone").alias("gamer_ltz_name"), ltz.alias("game_event_ltz"), *carry)
    return out.select(*ENHANCED_COLUMNS[:9], F.dayname("game_event_ltz").alias("dow_name"),
                      time_of_day(F.hour("game_event_ltz")).alias("tod_name"), *carry)


def dedupe_enhanced(enriched: DataFrame) -> DataFrame:
    """One row per merge key, kept by earliest load, file, row and range start.

    ``enriched`` must carry the columns of ``MERGE_PREFERENCE``.
    """
    kept = keep_first(enriched.select(*ENHANCED_COLUMNS, *MERGE_PREFERENCE), MERGE_KEY,
                      [F.col(c) for c in MERGE_PREFERENCE])
    return kept


def enhanced_table(logs: DataFrame, locations: DataFrame) -> DataFrame:
    """The enhanced log table as an insert-only merge of all log rows leaves it.

    Rows are dealt by merge key while they are still narrow.  So they are shuffled and sorted once, and a task
    sorts few of the wide located rows.
    """
    dealt = deal_finely(logs.select(*LOG_COLUMNS), "user_login", "datetime_iso8601", "user_event")
    enriched = enrich_logs(dealt, locations, carry=MERGE_PREFERENCE)
    return dedupe_enhanced(enriched).select(*ENHANCED_COLUMNS)


def add_missed_events(spark: SparkSession, stored: str, logs: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the events that could not be located when the enhanced table at ``stored`` was built, and return the table.

    Only log rows whose merge key the table lacks are located again, with all of ``locations``.  They go to new
    files; ``added_later`` tells them from the rows stored before, which stay as they are.
    """
    table = spark.read.parquet(stored)
    if "added_later" not in table.columns:
        table = add_column(table, "added_later", "boolean")
    names = dict(zip(["user_login", "datetime_iso8601", "user_event"], MERGE_KEY))
    missing = merge_insert(table, logs.select(*LOG_COLUMNS).withColumnsRenamed(names), MERGE_KEY, null_safe=True) \
        .withColumnsRenamed({new: old for old, new in names.items()})
    added = add_column(enhanced_table(missing, locations), "added_later", "boolean", F.lit(True))
    added.write.mode("append").parquet(stored)
    whole = spark.read.schema(added.schema).parquet(stored)
    return whole.withColumn("added_later", F.coalesce("added_later", F.lit(False)))


def delete_gamer(enhanced: DataFrame, gamer: str) -> DataFrame:
    """The table without one gamer's rows (exact name; NULL names kept)."""
    return delete_where(enhanced, F.col("gamer_name") == F.lit(gamer))


# ---------------------------------------------------------------- sessions

def session_lengths(enhanced: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Minutes from each event to the same gamer's next event in local time.

    The next event is found in two steps so no task holds all events of a very
    active gamer: a ``lead`` inside (gamer, hour chunk) partitions, then, for
    the last event of each chunk, the first event of the gamer's next
    non-empty chunk, taken from a small per-chunk summary.  The window, the
    summary and the final join all use the same non-null partition keys
    (gamer text, gamer-is-NULL flag, chunk), so the events are shuffled once.
    """
    keys = ["_g", "_gnull", "_chunk"]
    e = enhanced.select("gamer_name", F.col("game_event_ltz").alias("login"), *carry).select(
        "*", F.coalesce(F.col("gamer_name"), F.lit("")).alias("_g"), F.col("gamer_name").isNull().alias("_gnull"),
        F.coalesce(F.floor(epoch_minutes("login") / SESSION_CHUNK_MINUTES), F.lit(0)).cast("bigint").alias("_chunk"))
    within = deal_finely(e, *keys).withColumn("_next_in", F.lead("login").over(Window.partitionBy(*keys).orderBy("login")))
    firsts = within.groupBy(*keys).agg(F.min("login").alias("_first"))
    nexts = firsts.withColumn("_next_first", F.lead("_first").over(
        Window.partitionBy("_g", "_gnull").orderBy("_chunk"))).drop("_first")
    rows = within.join(nexts, keys, "left")
    logout = F.coalesce(F.col("_next_in"), F.col("_next_first"))
    length = F.when(logout.isNull(), F.lit(0)).otherwise(minutes_between(F.col("login"), logout))
    return rows.select("gamer_name", "login", logout.alias("logout"),
                       length.cast("bigint").alias("game_session_length"), *carry)


def session_heatmap(enhanced: DataFrame) -> DataFrame:
    """One row per closed session: its length band and the time of day it began."""
    s = session_lengths(enhanced, carry=["tod_name"]).where(F.col("logout").isNotNull())
    return s.select(session_band("game_session_length").alias("session_length"), "tod_name")


def session_band_counts(enhanced: DataFrame) -> DataFrame:
    """Closed sessions per (length band, time of day)."""
    return session_heatmap(enhanced).groupBy("session_length", "tod_name") \
        .agg(F.count(F.lit(1)).alias("sessions"))


def longest_sessions(enhanced: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` longest closed sessions, ranked from 1."""
    order = [F.col("game_session_length").desc(), F.col("gamer_name").asc_nulls_last(),
             F.col("login").asc()]
    top = session_lengths(enhanced).where(F.col("logout").isNotNull()).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "gamer_name", "login", "logout", "game_session_length")


def gamer_session_summary(enhanced: DataFrame) -> DataFrame:
    """Per gamer: events, closed sessions, longest and total session minutes."""
    s = session_lengths(enhanced)
    closed = F.col("logout").isNotNull()
    return s.groupBy("gamer_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("logout").alias("closed_sessions"),
        F.max(F.when(closed, F.col("game_session_length"))).alias("longest_session"),
        F.sum("game_session_length").cast("bigint").alias("total_minutes"))


def players_by_hour(logs: DataFrame) -> DataFrame:
    """Distinct gamers online and arrivals in each UTC hour that any stay touches.

    A stay is a login directly followed by the same gamer's logoff.  A gamer's stays can only share
    the hours in which one begins or ends; these are counted as distinct (gamer, hour) pairs.  The full
    hours between them are counted by their first and last alone and summed over time, so
    a stay of several years costs no more than one of an hour.
    """
    key = ["user_login", "datetime_iso8601", "user_event"]
    events = logs.select(*key).dropna().distinct()
    paired = with_next(events, ["user_login"], {"time": F.col("datetime_iso8601"), "event": F.col("user_event")}, epoch_hour("datetime_iso8601"))
    stays = paired.where((F.col("user_event") == "login") & (F.col("next.event") == "logoff")) \
        .select("user_login", epoch_hour("datetime_iso8601").alias("first"), epoch_hour("next.time").alias("last"))
    edges = stays.select("user_login", F.explode(F.array("first", "last")).alias("hour")).distinct() \
        .groupBy("hour").agg(F.count(F.lit(1)).alias("players"))
    arrivals = stays.groupBy(F.col("first").alias("hour")).agg(F.count(F.lit(1)).alias("arrivals"))
    steps = stays.where(F.col("last") > F.col("first") + 1) \
        .select(F.inline(F.array(F.struct((F.col("first") + 1).alias("hour"), F.lit(1).alias("step")),
                                 F.struct(F.col("last").alias("hour"), F.lit(-1).alias("step"))))) \
        .groupBy("hour").agg(F.sum("step").alias("step"))
    # One row for each hour of the calendar at most, so a single window over all of them is small.
    by_hour = Window.orderBy("hour")
    spans = steps.select("hour", F.sum("step").over(by_hour).alias("players"), (F.lead("hour").over(by_hour) - 1).alias("until")).where(F.col("players") > 0)
    between = spans.select(F.explode(F.sequence("hour", "until")).alias("hour"), "players")
    return edges.unionByName(between).unionByName(arrivals, allowMissingColumns=True).groupBy("hour").agg(
        F.sum("players").alias("players"), F.coalesce(F.sum("arrivals"), F.lit(0)).alias("arrivals")) \
        .select(hour_start("hour").alias("hour_start"), "players", "arrivals")


# ---------------------------------------------------------------- audience tallies

def gamer_cities(enhanced: DataFrame) -> DataFrame:
    return enhanced.select("gamer_name", "city").distinct()


def time_of_day_tally(enhanced: DataFrame) -> DataFrame:
    return enhanced.groupBy(F.col("tod_name").alias("time_of_day")) \
        .agg(F.count(F.lit(1)).alias("tally")).orderBy(F.col("tally").desc())


def gamer_timelines(enhanced: DataFrame) -> DataFrame:
    """Each gamer's local event times, ascending, joined with ' / '.

    Built per (gamer, day) first and then per gamer, so a very active gamer's
    text is assembled from pieces prepared in parallel.
    """
    chunk = F.floor(epoch_minutes("game_event_ltz") / TIMELINE_CHUNK_MINUTES)
    return ordered_listagg(enhanced, ["gamer_name"], millis_text("game_event_ltz"),
                           F.col("game_event_ltz"), " / ", "login_and_logout",
                           chunk=chunk, count_col="event_count")


def rows_by_zone(enhanced: DataFrame) -> DataFrame:
    return enhanced.groupBy("gamer_ltz_name", "dow_name").agg(F.count(F.lit(1)).alias("events"))


def daily_country_activity(enhanced: DataFrame) -> DataFrame:
    return enhanced.groupBy(F.to_date("game_event_ltz").alias("local_date"), "country").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("gamer_name").alias("gamers"),
        F.sum(F.when(F.col("game_event_name") == "login", 1).otherwise(0)).cast("bigint").alias("logins"))


def gamer_roaming(enhanced: DataFrame) -> DataFrame:
    """Gamers located in more than one country: how many, which, and their events.

    Counts are combined per (gamer, country) first, so a very active gamer's
    rows are reduced before the per-gamer step.
    """
    per_country = enhanced.where(F.col("country").isNotNull()) \
        .groupBy("gamer_name", "country").agg(F.count(F.lit(1)).alias("n"))
    per_gamer = per_country.groupBy("gamer_name").agg(
        F.count(F.lit(1)).alias("countries"),
        F.array_join(F.sort_array(F.collect_list("country")), ", ").alias("country_list"),
        F.sum("n").cast("bigint").alias("events"))
    return per_gamer.where(F.col("countries") > 1)


def gamer_retention(logs: DataFrame) -> DataFrame:
    """Gamers of each first week that played again in each later week; weeks begin on Monday, UTC.

    Events are reduced to one row per gamer and week before anything else, so very active gamers weigh no more than others.
    """
    weeks = logs.where(F.col("user_login").isNotNull() & F.col("datetime_iso8601").isNotNull()) \
        .select("user_login", F.date_trunc("week", "datetime_iso8601").cast("date").alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user_login"))
    counts = weeks.withColumn("cohort_week", first).groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_number")) \
        .agg(F.count(F.lit(1)).alias("gamers"))
    # All of a cohort's gamers play in its first week.
    whole = F.first("gamers").over(Window.partitionBy("cohort_week").orderBy("week_number"))
    return counts.withColumn("cohort_gamers", whole)
