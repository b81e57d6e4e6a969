"""The web catalog: products with image, price, sizes and the accessories offered with them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.feeds import feed_records, good_records
from ..sources.tables import read_table
from .feeds import FEEDS, files_of

IMAGE_URL = "https://images.example.org/sweatsuits/"
NO_ACCESSORIES = "Plain accessories in every colour"


def cleaned_feeds(feed_files: DataFrame) -> DataFrame:
    """Sizes, product lines and coordination in one table: feed, code (or size) and what the feed says of it."""
    def part(name: str, key: str, *values: str) -> DataFrame:
        return good_records(files_of(feed_files, name), FEEDS[name]).select(
            F.lit(name).alias("feed"), F.col(key).alias("key"), (F.concat_ws(" / ", *values) if values else F.lit(None).cast("string")).alias("value"))

    return reduce(DataFrame.unionByName, [part("sizes", "size_name"), part("product_line", "product_code", "headband", "wristband"),
                                          part("coordination", "product_code", "matching_suit")])


def listed_products(sweatsuits: DataFrame, images: DataFrame, base_url: str = IMAGE_URL) -> DataFrame:
    """Products that have an image, named after its file, with price and image address."""
    words = F.regexp_replace(F.regexp_replace("file_name", r"(?i)\.png$", ""), "_", " ")
    return sweatsuits.join(images.select(F.col("relative_path").alias("file_name")), "file_name", "left_semi").select(
        F.initcap(words).alias("product_name"), "file_name", "color_or_style", "price", F.concat(F.lit(base_url), "file_name").alias("file_url"))


def size_names(feed_files: DataFrame) -> DataFrame:
    return good_records(files_of(feed_files, "sizes"), FEEDS["sizes"])


def accessories(feed_files: DataFrame) -> DataFrame:
    """The pair of accessories for each code that both feeds know; a headband alone is not offered.

    Of several complete records for a code the last delivered one counts, by file name and place in the file.
    """
    lines = feed_records(files_of(feed_files, "product_line"), FEEDS["product_line"]).where(F.col("reason").isNull()).dropna(subset=["product_code", "headband", "wristband"])
    latest = lines.groupBy("product_code").agg(F.max(F.struct("file_name", "record_number", "headband", "wristband")).alias("line"))
    matched = good_records(files_of(feed_files, "coordination"), FEEDS["coordination"]).select("product_code")
    return latest.join(matched, "product_code", "left_semi").select("product_code", F.concat_ws(", ", "line.headband", "line.wristband").alias("pieces"))


def offers(upsell: DataFrame, feed_files: DataFrame) -> DataFrame:
    """The accessories offered with each style; NULL where a style's code leads to none."""
    return upsell.join(accessories(feed_files), "product_code", "left").select("color_or_style", "pieces")


def web_catalog(products: DataFrame, feed_files: DataFrame, upsell: DataFrame) -> DataFrame:
    """One row per listed product, with all sizes in one text and the accessories to offer, or a standing text."""
    sizes = size_names(feed_files).agg(F.array_join(F.sort_array(F.collect_set("size_name")), ", ").alias("sizes"))
    # `sizes` is a single row; the list of sizes does not grow with the catalog.
    return products.join(offers(upsell, feed_files), "color_or_style", "left").crossJoin(F.broadcast(sizes)) \
        .select("product_name", "color_or_style", "price", "file_url", "sizes", F.coalesce("pieces", F.lit(NO_ACCESSORIES)).alias("goes_with"))


def by_color(catalog: DataFrame, color: str) -> DataFrame:
    """Catalog rows for one colour or style chosen at run time (bound as a value, never pasted into SQL)."""
    return catalog.where(F.col("color_or_style") == F.lit(color))


def catalog_gaps(sweatsuits: DataFrame, images: DataFrame, upsell: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Products that the catalog would drop or show without price, style or accessories, and unused images.

    For a product without an image, the image whose name differs in letter case alone is suggested.
    """
    def found(issue: str, rows: DataFrame, item: str) -> DataFrame:
        suggestion = F.col("suggestion") if "suggestion" in rows.columns else F.lit(None).cast("string")
        return rows.select(F.lit(issue).alias("issue"), F.col(item).alias("item"), suggestion.alias("suggestion"))

    paths = images.select(F.col("relative_path").alias("file_name"))
    alike = images.groupBy(F.lower("relative_path").alias("_lower")).agg(F.min("relative_path").alias("suggestion"))
    unseen = sweatsuits.join(paths, "file_name", "left_anti").withColumn("_lower", F.lower("file_name")).join(alike, "_lower", "left")
    return reduce(DataFrame.unionByName, [
        found("no_image", unseen, "file_name"), found("unused_image", paths.join(sweatsuits, "file_name", "left_anti"), "file_name"),
        found("no_price", sweatsuits.where(F.col("price").isNull()), "file_name"),
        found("no_style", sweatsuits.where(F.col("color_or_style").isNull()), "file_name"),
        found("no_accessories", offers(upsell, feed_files).where(F.col("pieces").isNull()), "color_or_style")])


# ------------------------------------------------------------------ jobs over a table folder

def _tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in ("sweatsuits", "product_images", "upsell_mapping", "feed_files")]


def clean_product_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_feeds(read_table(spark, folder, "feed_files"))


def product_list(spark: SparkSession, folder: str) -> DataFrame:
    sweatsuits, images, *_ = _tables(spark, folder)
    return listed_products(sweatsuits, images)


def published_catalog(spark: SparkSession, folder: str) -> DataFrame:
    sweatsuits, images, upsell, feed_files = _tables(spark, folder)
    return web_catalog(listed_products(sweatsuits, images), feed_files, upsell)


def catalog_by_color(spark: SparkSession, folder: str, color: str = "Juniper Saffron 00-00001") -> DataFrame:
    return by_color(published_catalog(spark, folder), color)


def catalog_sizes_cross(spark: SparkSession, folder: str) -> DataFrame:
    """Every product in every size; the list of sizes does not grow with the products."""
    return product_list(spark, folder).crossJoin(F.broadcast(size_names(read_table(spark, folder, "feed_files"))))


def find_catalog_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_gaps(*_tables(spark, folder))
