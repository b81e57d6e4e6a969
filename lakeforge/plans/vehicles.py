"""Vehicle decoding: VINs split into codes, five lookups, and a one-job inventory backfill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..operators.changes import rewrite_table
from ..session import fresh_location
from ..sources.tables import read_table

# Model-year codes in order; the code at position i (from 0) stands for year 2010 + i.
MODEL_YEAR_CODES = "ABCDEFGHJKLMNPRSTVWXY123456789"
FIRST_MODEL_YEAR = 2010

DECODED_COLUMNS = ["manuf_name", "vehicle_type", "make_name", "plant_name", "model_year", "model_name",
                   "desc1", "desc2", "desc3", "desc4", "desc5", "engine", "drive_type", "transmission", "mpg"]
STOCK_COLUMNS = ["vin", "exterior", "interior"] + DECODED_COLUMNS
STOCK_SCHEMA = StructType([StructField(c, StringType()) for c in STOCK_COLUMNS])
# Columns the backfill sets; the model name is left as it is.
BACKFILL_COLUMNS = [c for c in DECODED_COLUMNS if c != "model_name"]


def model_year(code: Column) -> Column:
    """Four-digit year text of a one-character model-year code; NULL for other characters."""
    idx = F.instr(F.lit(MODEL_YEAR_CODES), code)
    return F.when((F.length(code) == 1) & (idx > 0),
                  (F.lit(FIRST_MODEL_YEAR - 1) + idx).cast("string"))


def vin_codes(vins: DataFrame) -> DataFrame:
    """Maker (1-3), descriptor (4-8), model-year (10) and plant (11) codes of each VIN."""
    return vins.select(
        "vin", F.substring("vin", 1, 3).alias("wmi"), F.substring("vin", 4, 5).alias("vds"),
        model_year(F.substring("vin", 10, 1)).alias("model_year"), F.substring("vin", 11, 1).alias("plant_code"))


def decode(stock: DataFrame, wmi: DataFrame, makes: DataFrame, plants: DataFrame, models: DataFrame) -> DataFrame:
    """Every decoding of every distinct VIN; a VIN missing any lookup gives no row.

    The four lookups do not grow with the stock; as long as they are small, Spark
    sends them to all tasks and does not shuffle the VINs for the joins.
    """
    codes = vin_codes(stock.select("vin").distinct()).where(F.col("model_year").isNotNull())
    w = wmi.select("wmi", "manuf_id", "manuf_name", "vehicle_type")
    m = makes.select("manuf_id", "make_id", "make_name")
    p = plants.select("make_id", "plant_code", "plant_name")
    d = models.select("make_id", "vds", "model_name", "desc1", "desc2", "desc3", "desc4",
                      "desc5", "engine", "drive_type", "transmission", "mpg")
    j = codes.join(w, "wmi").join(m, "manuf_id").join(p, ["make_id", "plant_code"]).join(d, ["make_id", "vds"])
    return j.select("vin", *DECODED_COLUMNS)


def ambiguous(decoded: DataFrame) -> DataFrame:
    """VINs with more than one decoding."""
    return decoded.groupBy("vin").agg(F.count(F.lit(1)).alias("matches")).where(F.col("matches") > 1)


def count_by_model(stock: DataFrame, decoded: DataFrame) -> DataFrame:
    """Distinct VINs by make, model and year; those without a single decoding count together, with NULLs."""
    described = ["make_name", "model_name", "model_year"]
    single = decoded.groupBy("vin").agg(F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in described]).where(F.col("_n") == 1)
    return stock.select("vin").distinct().join(single, "vin", "left").groupBy(*described).agg(F.count(F.lit(1)).alias("vehicles"))


def stock_table(lot_stock: DataFrame) -> DataFrame:
    """Delivered inventory shaped as the stock table, attributes not yet decoded."""
    return lot_stock.select("vin", "exterior", "interior",
                            *[F.lit(None).cast("string").alias(c) for c in DECODED_COLUMNS])


def backfill(stock: DataFrame, decoded: DataFrame) -> DataFrame:
    """Fill every undecoded stock row whose VIN has exactly one decoding, in one join.

    VINs with several decodings keep their NULLs (see ``ambiguous``).  Rows
    already carrying a maker are left unchanged, so a rerun changes nothing.
    """
    unique = decoded.groupBy("vin").agg(F.count(F.lit(1)).alias("_n"),
                                        *[F.first(c).alias(f"_d_{c}") for c in BACKFILL_COLUMNS]) \
        .where(F.col("_n") == 1).drop("_n")
    j = stock.join(unique, "vin", "left")
    fill = F.col("manuf_name").isNull() & F.col("_d_manuf_name").isNotNull()
    return j.select(*[F.when(fill, F.col(f"_d_{c}")).otherwise(F.col(c)).alias(c) if c in BACKFILL_COLUMNS
                      else F.col(c) for c in STOCK_COLUMNS])


def remaining(stock: DataFrame) -> DataFrame:
    """Rows and distinct VINs still lacking a maker."""
    return stock.where(F.col("manuf_name").isNull()).agg(
        F.count(F.lit(1)).alias("rows_remaining"), F.count_distinct("vin").alias("vins_remaining"))


# ------------------------------------------------------------------ jobs over a table folder

def _decoded(spark: SparkSession, folder: str, stock: DataFrame | None = None) -> DataFrame:
    def t(name: str) -> DataFrame:
        return read_table(spark, folder, name)

    return decode(stock if stock is not None else read_table(spark, folder, "lot_stock"), t("wmi_to_manuf"), t("manuf_to_make"),
                  t("manuf_plants"), t("make_model_vds"))


def decode_vins(spark: SparkSession, folder: str) -> DataFrame:
    return _decoded(spark, folder)


def ambiguous_vins(spark: SparkSession, folder: str) -> DataFrame:
    return ambiguous(_decoded(spark, folder))


def backfill_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Store the stock table, report ambiguous VINs, and rewrite the stock table filled."""
    location = fresh_location(spark, "lot_stock")
    stock_table(read_table(spark, folder, "lot_stock")).write.parquet(location)
    stock = spark.read.parquet(location)
    undecoded = stock.where(F.col("manuf_name").isNull())
    decoded = _decoded(spark, folder, undecoded)
    ambiguous(decoded).write.parquet(fresh_location(spark, "ambiguous_vins"))
    return rewrite_table(backfill(stock, decoded), "lot_stock")


def undecoded_vins(spark: SparkSession, folder: str) -> DataFrame:
    stock = stock_table(read_table(spark, folder, "lot_stock"))
    return remaining(backfill(stock, _decoded(spark, folder)))


def stock_by_model(spark: SparkSession, folder: str) -> DataFrame:
    return count_by_model(read_table(spark, folder, "lot_stock"), _decoded(spark, folder))
