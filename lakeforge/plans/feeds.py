"""The delivered text feeds: fruit, countries, currencies, sizes and accessories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.changes import rewrite_table
from ..session import fresh_location
from ..sources.feeds import Feed, feed_records, good_records
from ..sources.tables import read_table

MAX_FRUIT_NAME = 25


def _no_number(fields: Column) -> Column:
    number = F.try_element_at(fields, F.lit(2))
    return ~number.rlike(r"^[0-9]+\z") | number.try_cast("bigint").isNull()


FEEDS = {
    "fruits": Feed(("fruit_name", "fruit_id"), "%", headers=2, checks={
        "bad_number": _no_number, "too_long": lambda fields: F.length(F.try_element_at(fields, F.lit(1))) > MAX_FRUIT_NAME}),
    "countries": Feed(("country_name", "official_name", "country_code"), "|", "\r", headers=1, quoted=True),
    "currencies": Feed(("country_code", "currency_code", "currency_name"), ",", headers=1),
    "sizes": Feed(("size_name",), record_end=";"),
    "product_line": Feed(("product_code", "headband", "wristband"), "|", ";"),
    "coordination": Feed(("product_code", "matching_suit"), "=", "^"),
}


def files_of(feed_files: DataFrame, feed: str) -> DataFrame:
    return feed_files.where(F.col("feed") == feed)


def load_feeds(feed_files: DataFrame, target: str, quarantine: str, ragged: bool = False) -> None:
    """Write the good records of each feed to ``<target>/<feed>`` and all others to ``quarantine``."""
    refused = []
    for name, feed in FEEDS.items():
        files = files_of(feed_files, name)
        good_records(files, feed, ragged).write.parquet(f"{target}/{name}")
        refused.append(feed_records(files, feed, ragged).where(F.col("reason").isNotNull())
                       .select(F.lit(name).alias("feed"), "file_name", "record_number", "record", "reason"))
    reduce(DataFrame.unionByName, refused).write.parquet(quarantine)


def without_loaded(feed_files: DataFrame) -> DataFrame:
    """The delivery table's next contents once its known feeds are loaded: files of unknown feeds alone."""
    return rewrite_table(feed_files.where(~F.col("feed").isin(*FEEDS)), "feed_files")


def fruit_options(feed_files: DataFrame) -> DataFrame:
    """Fruit that can be picked for an order: id, name and the text to search for it."""
    fruits = good_records(files_of(feed_files, "fruits"), FEEDS["fruits"])
    return fruits.select(F.col("fruit_id").cast("bigint").alias("fruit_id"), "fruit_name", F.col("fruit_name").alias("search_on"))


def country_currencies(feed_files: DataFrame) -> DataFrame:
    """Each country with every currency it uses; a country without a code or currency stays, with NULLs."""
    countries = good_records(files_of(feed_files, "countries"), FEEDS["countries"])
    return countries.join(good_records(files_of(feed_files, "currencies"), FEEDS["currencies"]), "country_code", "left") \
        .select("country_name", "country_code", "currency_code", "currency_name")


# ------------------------------------------------------------------ jobs over a table folder

def rejected_feed_records(spark: SparkSession, folder: str, ragged: bool = False) -> DataFrame:
    """Load all feeds and return the quarantine table."""
    quarantine = fresh_location(spark, "feed_quarantine")
    load_feeds(read_table(spark, folder, "feed_files"), fresh_location(spark, "feeds"), quarantine, ragged)
    return spark.read.parquet(quarantine)


def load_fruit_options(spark: SparkSession, folder: str) -> DataFrame:
    return rewrite_table(fruit_options(read_table(spark, folder, "feed_files")), "fruit_options")


def country_currency(spark: SparkSession, folder: str) -> DataFrame:
    return country_currencies(read_table(spark, folder, "feed_files"))
