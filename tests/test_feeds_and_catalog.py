"""Feeds loaded record by record, the catalog made from them, and SQL table functions.  Records written here are made up for the tests."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeforge.functions.sql_functions import register_postal_history, register_vin_decoder
from lakeforge.plans import catalog, feeds, vehicle_sql, vehicles
from lakeforge.sources.feeds import Feed, feed_records
from lakeforge.sources.tables import read_table
from lakeforge.streaming.materialize import definition_of
from support import assert_same, data_folder, duckdb_over

FORMATS = {"fruits": ("\n", 2, 2, "%"), "countries": ("\r", 1, 3, "|"), "currencies": ("\n", 1, 3, ","), "sizes": (";", 0, 1, None),
           "product_line": (";", 0, 3, "|"), "coordination": ("^", 0, 2, "=")}
SCALES = ["sf0.001", "odd", "sf0.01"]


def rows_of(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def judged(folder):
    """Every record with its fields and the reason why a strict load refuses it, read in plain Python."""
    for f in rows_of(folder, "feed_files"):
        end, headers, n, sep = FORMATS[f["feed"]]
        for i, record in enumerate(f["body"].split(end)):
            if i < headers or not record.strip():
                continue
            kept = re.sub('"[^"]*"', lambda m: m[0].replace("|", "\0"), record) if f["feed"] == "countries" else record
            fields = [x.replace("\0", "|") for x in (kept.split(sep) if sep else [kept])]
            reason = None
            if len(fields) != n:
                reason = "field_count"
            elif f["feed"] == "fruits" and not (re.fullmatch("[0-9]+", fields[1]) and int(fields[1]) < 2**63):
                reason = "bad_number"
            elif f["feed"] == "fruits" and len(fields[0]) > 25:
                reason = "too_long"
            yield f["feed"], f["file_name"], i + 1, record, reason, [x.strip() for x in fields]


@pytest.mark.parametrize("scale", SCALES)
def test_refused_records(spark, scale):
    folder = data_folder(scale)
    want = Counter(r[:5] for r in judged(folder) if r[4])
    assert Counter(map(tuple, feeds.rejected_feed_records(spark, folder).collect())) == want
    fruits = {(int(r[5][1]), r[5][0], r[5][0]) for r in judged(folder) if r[0] == "fruits" and not r[4]}
    got = feeds.load_fruit_options(spark, folder).collect()
    assert len(got) == len(fruits) and set(map(tuple, got)) == fruits


def test_quotes_ragged_records_and_checks(spark):
    feed = Feed(("a", "b"), "|", ";", quoted=True, checks={"bad": lambda f: f[0] == "no"})
    body = '"x|""y""" | 1;;\n ;one;1|2|3;no|5;"|"|'
    files = spark.createDataFrame([("f", body), ("g", None), ("h", "")], "file_name string, body string")
    def read(ragged):
        return [(r.record_number, r.reason, r.a, r.b) for r in feed_records(files, feed, ragged).orderBy("record_number").collect()]
    assert read(False) == [(1, None, 'x|"y"', "1"), (4, "field_count", "one", None), (5, "field_count", "1", "2"), (6, "bad", "no", "5"), (7, None, "|", None)]
    assert [r[1] for r in read(True)] == [None, None, None, "bad", None]


def test_loaded_files_leave_the_delivery_table(spark):
    files = spark.createDataFrame([("sizes", "a", "S;M"), ("notes", "b", "x")], "feed string, file_name string, body string")
    assert [r.file_name for r in feeds.without_loaded(files).collect()] == ["b"] and files.count() == 2


@pytest.mark.parametrize("scale", SCALES)
def test_catalog_and_its_gaps(spark, scale):
    folder = data_folder(scale)
    suits, images = rows_of(folder, "sweatsuits"), {r["relative_path"] for r in rows_of(folder, "product_images")}
    known = {r[5][0] for r in judged(folder) if r[0] == "coordination" and not r[4]}
    pairs = {r[5][0]: ", ".join(r[5][1:]) for r in sorted(judged(folder), key=lambda r: r[1:3]) if r[0] == "product_line" and not r[4] and all(r[5])}
    offered = {r["color_or_style"]: pairs.get(r["product_code"]) if r["product_code"] in known else None for r in rows_of(folder, "upsell_mapping")}
    sizes = ", ".join(sorted({r[5][0] for r in judged(folder) if r[0] == "sizes"}))
    got = catalog.published_catalog(spark, folder).collect()
    assert Counter((r.color_or_style, r.price, r.file_url, r.sizes, r.goes_with) for r in got) == Counter(
        (s["color_or_style"], s["price"], catalog.IMAGE_URL + s["file_name"], sizes, offered.get(s["color_or_style"]) or catalog.NO_ACCESSORIES)
        for s in suits if s["file_name"] in images)
    alike = {p.lower(): p for p in sorted(images, reverse=True)}
    want = [("no_image", s["file_name"], alike.get(s["file_name"].lower())) for s in suits if s["file_name"] not in images]
    want += [("unused_image", p, None) for p in images - {s["file_name"] for s in suits}]
    want += [("no_price", s["file_name"], None) for s in suits if s["price"] is None] + [("no_style", s["file_name"], None) for s in suits if s["color_or_style"] is None]
    want += [("no_accessories", style, None) for style, text in offered.items() if text is None]
    assert Counter(map(tuple, catalog.find_catalog_gaps(spark, folder).collect())) == Counter(want)
    assert catalog.catalog_sizes_cross(spark, folder).count() == len(got) * len(sizes.split(", "))


def test_sizes_and_currencies(spark, small):
    got = feeds.country_currency(spark, small).collect()
    countries = {tuple(r[5]) for r in judged(small) if r[0] == "countries"}
    money = {tuple(r[5]) for r in judged(small) if r[0] == "currencies"}
    assert len(got) == sum(max(1, len([m for m in money if m[0] == c[2]])) for c in countries)
    assert not [r for r in got if r.country_name.startswith('"')]


def test_vin_decoder_in_sql(spark, small):
    def t(name):
        return read_table(spark, small, name)
    register_vin_decoder(spark, t("wmi_to_manuf"), t("manuf_to_make"), t("manuf_plants"), t("make_model_vds"))
    t("lot_stock").select("vin").distinct().createOrReplaceTempView("stock_vins")
    assert assert_same(spark.sql("SELECT d.* FROM stock_vins s, LATERAL decode_vin(s.vin) d"), duckdb_over(small), vehicle_sql.DECODE_VINS) > 0
    assert assert_same(vehicles.stock_by_model(spark, small), duckdb_over(small), vehicle_sql.STOCK_BY_MODEL) > 0


def test_postal_history_in_sql(spark):
    days = spark.createDataFrame([("00123", "US", "2024-01-01"), ("00123", "US", "2024-01-01"), ("00123", "CA", "2024-01-02"), (None, "US", "2024-01-03")],
                                 "postal_code string, country string, day string").select("postal_code", "country", F.to_date("day").alias("date_valid_std"))
    register_postal_history(spark, days)
    assert spark.sql("SELECT count(*), count(DISTINCT date_valid_std) FROM postal_history('00123', 'US')").first()[:] == (2, 1)


def test_a_definition_changes_with_the_calculation_alone(spark):
    schema = spark.createDataFrame([], "a int, b array<int>").schema
    def version(number):
        return definition_of(spark, schema, lambda df: df.select(F.transform("b", lambda x: x + number), *[(F.col("a") * i).alias(f"c{i}") for i in range(60)]))
    assert version(1) == version(1) != version(2)
