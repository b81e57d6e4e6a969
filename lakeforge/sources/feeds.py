"""Text feeds delivered as a table of whole files, loaded record by record.

A strict load of delimited text stops at the first bad record.  Here each record is judged on its own: good ones
are loaded, also from files with bad ones, and every other is reported with its place and the reason.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stands for a separator within quotes while a record is split; a control character that no feed uses.
HELD = "\x1f"


@dataclass(frozen=True)
class Feed:
    """How a feed's files are read, and what its records must meet beyond their number of fields.

    ``checks`` names reasons; each gives a condition on the array of a record's fields under which it is refused.
    """

    columns: tuple[str, ...]
    separator: str = ""
    record_end: str = "\n"
    headers: int = 0
    quoted: bool = False
    checks: dict[str, Callable[[Column], Column]] = field(default_factory=dict)


def _fields(record: Column, feed: Feed) -> Column:
    if not feed.separator:
        return F.array(record)
    if not feed.quoted:
        return F.split(record, rf"\Q{feed.separator}\E", -1)
    # Between double quotes, every other piece is quoted, also where a quote within a field is doubled.
    held = F.transform(F.split(record, '"', -1), lambda piece, i: F.when(i % 2 == 1, F.replace(piece, F.lit(feed.separator), F.lit(HELD))).otherwise(piece))
    return F.transform(F.split(F.array_join(held, '"'), rf"\Q{feed.separator}\E", -1), lambda f: F.replace(f, F.lit(HELD), F.lit(feed.separator)))


def _value(text: Column, quoted: bool) -> Column:
    """A field without the white space around it and its quotes; NULL when nothing is left."""
    bare = F.regexp_replace(text, r"^\s+|\s+$", "")
    if quoted:
        inner = F.replace(F.regexp_extract(bare, r'(?s)^"(.*)"$', 1), F.lit('""'), F.lit('"'))
        bare = F.when(bare.rlike(r'(?s)^".*"$'), inner).otherwise(bare)
    return F.when(bare != "", bare)


def feed_records(files: DataFrame, feed: Feed, ragged: bool = False) -> DataFrame:
    """Every record of ``files`` (file_name, body) but headers and blank ones, with the reason why it is refused.

    Columns: file_name, record_number (from 1, counting all records), record, reason (NULL for good records), and
    the feed's columns as trimmed text.  With ``ragged``, missing fields are NULL and further ones are left out.
    """
    ended = F.split("body", rf"\Q{feed.record_end}\E", -1)
    records = files.select("file_name", F.posexplode(ended).alias("_pos", "record")) \
        .where((F.col("_pos") >= feed.headers) & F.col("record").rlike(r"\S")).withColumn("_fields", _fields(F.col("record"), feed))
    reason = F.when(F.size("_fields") != len(feed.columns), F.lit("field_count")) if not ragged else F.when(F.lit(False), F.lit(""))
    for name, refused in feed.checks.items():
        reason = reason.when(F.coalesce(refused(F.col("_fields")), F.lit(True)), F.lit(name))
    return records.select("file_name", (F.col("_pos") + 1).cast("bigint").alias("record_number"), "record", reason.alias("reason"),
                          *[_value(F.try_element_at("_fields", F.lit(i + 1)), feed.quoted).alias(c) for i, c in enumerate(feed.columns)])


def good_records(files: DataFrame, feed: Feed, ragged: bool = False) -> DataFrame:
    """The records that a load takes, each once although files are sent again: the feed's columns."""
    return feed_records(files, feed, ragged).where(F.col("reason").isNull()).select(*feed.columns).distinct()
