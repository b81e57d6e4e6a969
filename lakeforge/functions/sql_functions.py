"""SQL-callable versions of the column helpers, for users who write Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.vehicles import DECODED_COLUMNS, FIRST_MODEL_YEAR, MODEL_YEAR_CODES
from .geo import CAFE_LAT, CAFE_LNG, EARTH_RADIUS_M, POINT_WKT


def register(spark: SparkSession) -> None:
    """Create session functions ``distance_to_cafe(lng, lat)`` and ``distance_to_cafe_wkt(point_text)``.

    Both are SQL-bodied, so they are inlined into the plan like any expression.
    """
    hav = (f"2 * {EARTH_RADIUS_M} * asin(least(1.0D, sqrt(pow(sin(radians(lat - {CAFE_LAT}) / 2), 2) + "
           f"cos(radians({CAFE_LAT})) * cos(radians(lat)) * pow(sin(radians(lng - ({CAFE_LNG})) / 2), 2))))")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION distance_to_cafe(lng DOUBLE, lat DOUBLE) "
              f"RETURNS DOUBLE RETURN CASE WHEN lng IS NULL OR lat IS NULL THEN NULL ELSE {hav} END")
    pattern = POINT_WKT.replace("\\", "\\\\")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION distance_to_cafe_wkt(wkt STRING) RETURNS DOUBLE RETURN "
              f"distance_to_cafe(try_cast(regexp_extract(wkt, '{pattern}', 1) AS DOUBLE), "
              f"try_cast(regexp_extract(wkt, '{pattern}', 2) AS DOUBLE))")


def register_vin_decoder(spark: SparkSession, wmi: DataFrame, makes: DataFrame, plants: DataFrame, models: DataFrame) -> None:
    """Create the session's table function ``decode_vin(vin)``, one row for each decoding.

    It reads the four lookups as they are when it is called: ``SELECT d.* FROM stock, LATERAL decode_vin(vin) AS d``.
    """
    for name, lookup in {"vin_wmi": wmi, "vin_makes": makes, "vin_plants": plants, "vin_models": models}.items():
        lookup.createOrReplaceTempView(name)
    columns = ", ".join(f"{c} STRING" for c in DECODED_COLUMNS)
    year = f"instr('{MODEL_YEAR_CODES}', substring(code, 10, 1))"
    values = [f"CAST({year} + {FIRST_MODEL_YEAR - 1} AS STRING)" if c == "model_year" else c for c in DECODED_COLUMNS]
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION decode_vin(code STRING) RETURNS TABLE (vin STRING, {columns}) RETURN
        SELECT code, {", ".join(values)} FROM vin_wmi JOIN vin_makes USING (manuf_id) JOIN vin_plants USING (make_id) JOIN vin_models USING (make_id)
        WHERE wmi = substring(code, 1, 3) AND vds = substring(code, 4, 5) AND plant_code = substring(code, 11, 1)
          AND length(substring(code, 10, 1)) = 1 AND {year} > 0""")


def register_postal_history(spark: SparkSession, history: DataFrame) -> None:
    """Create the session's table function ``postal_history(postal_code, country)``: the days of that history, repeats kept."""
    history.createOrReplaceTempView("postal_history_days")
    spark.sql("""CREATE OR REPLACE TEMPORARY FUNCTION postal_history(code STRING, land STRING) RETURNS TABLE (date_valid_std DATE) RETURN
        SELECT date_valid_std FROM postal_history_days WHERE postal_code = code AND country = land""")
