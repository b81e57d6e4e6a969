"""Reference data: countries with regions, currencies, postal targets and history counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def countries_with_region(countries: DataFrame, nation: DataFrame, region: DataFrame,
                          name_col: str = "iso_country_name") -> DataFrame:
    """Each country with the nation key and region name matched by upper-cased name; misses stay NULL."""
    n = nation.select("n_nationkey", "n_name", "n_regionkey")
    r = region.select("r_regionkey", "r_name")
    j = countries.join(n, F.upper(countries[name_col]) == n["n_name"], "left") \
        .join(r, F.col("n_regionkey") == r["r_regionkey"], "left")
    return j.select(countries[name_col], "n_nationkey", "r_name")


def postal_targets(codes: DataFrame, country: str, prefixes: Sequence[str]) -> DataFrame:
    """Distinct postal codes of one country starting with any prefix."""
    hit = None
    for p in prefixes:
        c = F.col("postal_code").startswith(p)
        hit = c if hit is None else hit | c
    return codes.where((F.col("country") == country) & hit).select("postal_code").distinct()


def history_days(history: DataFrame, postal_code: str, country: str, first: str, last: str) -> DataFrame:
    """Daily history rows of one postal code and country within an inclusive date range."""
    rows = history.where((F.col("postal_code") == postal_code) & (F.col("country") == country)
                         & F.col("date_valid_std").between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
    return rows.agg(F.count(F.lit(1)).alias("days"))


def mailing_history(targets: DataFrame, history: DataFrame, country: str, first: str, last: str) -> DataFrame:
    """For each targeted postal code, the distinct days of its history within an inclusive date range."""
    rows = history.where((F.col("country") == country) & F.col("date_valid_std").between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
    # Days are made distinct before the join, so a code with very many rows reaches it as a few hundred.
    per_code = rows.select("postal_code", "date_valid_std").distinct().groupBy("postal_code").agg(
        F.count(F.lit(1)).alias("days"), F.min("date_valid_std").alias("first_day"), F.max("date_valid_std").alias("last_day"))
    return targets.join(per_code, "postal_code", "left").select("postal_code", F.coalesce("days", F.lit(0)).alias("days"), "first_day", "last_day")
