"""Tweets: nested JSON documents to typed, normalised tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import documents as doc
from ..session import fresh_location
from ..sources.tables import read_table

ISO_ZULU = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
CLASSIC = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}\z"


def created_instant(text: Column) -> Column:
    """UTC instant of 'YYYY-MM-DDTHH:MM:SSZ' or 'Ddd Mmm DD HH:MM:SS +0000 YYYY'; else NULL."""
    iso = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    classic = F.try_to_timestamp(F.substring(text, 5, 64), F.lit("MMM dd HH:mm:ss xx yyyy"))
    return F.when(text.rlike(ISO_ZULU), iso).when(text.rlike(CLASSIC), classic)


def documents(tweets: DataFrame) -> DataFrame:
    """Parsed tweets with their exact integer id; unparsable rows are dropped."""
    parsed = tweets.select(doc.parse_document("raw_status").alias("doc")).where(F.col("doc").isNotNull())
    tid = F.when(doc.holds_integer("doc", "$.id"), doc.field("doc", "$.id", "bigint"))
    return parsed.select(tid.alias("tweet_id"), "doc")


def _user_name() -> Column:
    return doc.field("doc", "$.user.name").alias("user_name")


def hashtags(tweets: DataFrame) -> DataFrame:
    """One row per hashtag element: user_name, tweet_id, hashtag_used."""
    d = documents(tweets)
    tags = F.try_variant_get("doc", "$.entities.hashtags", "array<variant>")
    return d.select(_user_name(), "tweet_id", F.explode(tags).alias("h")) \
        .select("user_name", "tweet_id", doc.field("h", "$.text").alias("hashtag_used"))


def urls(tweets: DataFrame) -> DataFrame:
    """One row per URL element: user_name, tweet_id, url_used (the display URL)."""
    d = documents(tweets)
    items = F.try_variant_get("doc", "$.entities.urls", "array<variant>")
    return d.select(_user_name(), "tweet_id", F.explode(items).alias("u")) \
        .select("user_name", "tweet_id", doc.field("u", "$.display_url").alias("url_used"))


def first_hashtag(tweets: DataFrame) -> DataFrame:
    first = doc.field("doc", "$.entities.hashtags[0].text")
    return documents(tweets).select("tweet_id", first.alias("first_hashtag")) \
        .where(F.col("first_hashtag").isNotNull())


def creation_dates(tweets: DataFrame) -> DataFrame:
    d = documents(tweets)
    created = created_instant(doc.field("doc", "$.created_at"))
    return d.select("tweet_id", F.to_date(created).alias("created_date")).orderBy("created_date")


def typed(tweets: DataFrame) -> DataFrame:
    """One row per distinct integer id with typed fields and entity counts."""
    d = documents(tweets).where(F.col("tweet_id").isNotNull())
    n_tags = F.coalesce(F.size(F.try_variant_get("doc", "$.entities.hashtags", "array<variant>")), F.lit(0))
    n_urls = F.coalesce(F.size(F.try_variant_get("doc", "$.entities.urls", "array<variant>")), F.lit(0))
    rows = d.select(
        "tweet_id",
        created_instant(doc.field("doc", "$.created_at")).alias("created_at"),
        doc.field("doc", "$.user.name").alias("user_name"),
        doc.field("doc", "$.user.screen_name").alias("screen_name"),
        doc.field("doc", "$.text").alias("tweet_text"),
        doc.field("doc", "$.lang").alias("lang"),
        F.greatest(n_tags, F.lit(0)).cast("int").alias("hashtag_count"),
        F.greatest(n_urls, F.lit(0)).cast("int").alias("url_count"))
    others = [c for c in rows.columns if c != "tweet_id"]
    return rows.groupBy("tweet_id").agg(*[F.any_value(c).alias(c) for c in others])


def hashtag_tally(tweets: DataFrame) -> DataFrame:
    """Distinct tweets and users per hashtag, letter case folded."""
    h = hashtags(tweets).withColumn("hashtag", F.lower("hashtag_used"))
    return h.groupBy("hashtag").agg(F.count_distinct("tweet_id").alias("tweets"),
                                    F.count_distinct("user_name").alias("users"))


def user_activity(typed_tweets: DataFrame) -> DataFrame:
    """Tweets per screen name and UTC day, with how many carry hashtags or URLs."""
    return typed_tweets.groupBy("screen_name", F.to_date("created_at").alias("created_date")).agg(
        F.count(F.lit(1)).alias("tweets"),
        F.sum(F.when(F.col("hashtag_count") > 0, 1).otherwise(0)).cast("bigint").alias("with_hashtags"),
        F.sum(F.when(F.col("url_count") > 0, 1).otherwise(0)).cast("bigint").alias("with_urls"))


# ------------------------------------------------------------------ jobs over a table folder

def _tweets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tweets")


def tweet_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags(_tweets(spark, folder))


def tweet_urls(spark: SparkSession, folder: str) -> DataFrame:
    return urls(_tweets(spark, folder))


def tweet_first_hashtag(spark: SparkSession, folder: str) -> DataFrame:
    return first_hashtag(_tweets(spark, folder))


def tweet_dates(spark: SparkSession, folder: str) -> DataFrame:
    return creation_dates(_tweets(spark, folder))


def typed_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed tweet table and return it."""
    location = fresh_location(spark, "tweets_typed")
    typed(_tweets(spark, folder)).write.parquet(location)
    return spark.read.parquet(location)


def tweet_hashtag_tally(spark: SparkSession, folder: str) -> DataFrame:
    return hashtag_tally(_tweets(spark, folder))


def tweet_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    return user_activity(typed(_tweets(spark, folder)))
