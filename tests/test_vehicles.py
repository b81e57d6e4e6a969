"""Vehicle jobs against SQL stating their expected results, plus decoding edge cases."""

import pytest

from lakeforge.plans import vehicle_sql as sql
from lakeforge.plans import vehicles
from support import assert_same, duckdb_over

CASES = [
    (vehicles.decode_vins, sql.DECODE_VINS),
    (vehicles.ambiguous_vins, sql.AMBIGUOUS_VINS),
    (vehicles.backfill_inventory, sql.BACKFILL_INVENTORY),
    (vehicles.undecoded_vins, sql.UNDECODED_VINS),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, small, job, query):
    assert_same(job(spark, small), duckdb_over(small), query)


def test_model_year_codes(spark):
    df = spark.createDataFrame([("A",), ("Y",), ("1",), ("9",), ("I",), ("Z",), ("",), ("a",)], "c string")
    got = [r[0] for r in df.select(vehicles.model_year(df.c)).collect()]
    assert got == ["2010", "2030", "2031", "2039", None, None, None, None]


def test_split_and_fanout(spark):
    stock = spark.createDataFrame([("SAJAJ4FX8LCP55916", None, None), ("sajaj4fx8lcp55916", None, None),
                                   ("SAJAJ4FX8LCP5591", None, None)], "vin string, exterior string, interior string")
    wmi = spark.createDataFrame([("SAJ", 1, "Maker", "Car")], "wmi string, manuf_id long, manuf_name string, vehicle_type string")
    makes = spark.createDataFrame([(1, "Make", 10)], "manuf_id long, make_name string, make_id long")
    plants = spark.createDataFrame([(10, "C", "Plant")], "make_id long, plant_code string, plant_name string")
    cols = "make_id long, model_id long, model_name string, vds string, desc1 string, desc2 string, desc3 string, " \
           "desc4 string, desc5 string, body_style string, engine string, drive_type string, transmission string, mpg string"
    models = spark.createDataFrame([(10, 1, "M1", "AJ4FX", "a", "b", "c", None, None, "s", "e", "d", "t", "30"),
                                    (10, 2, "M2", "AJ4FX", "a", "b", "c", None, None, "s", "e", "d", "t", "30")], cols)
    dec = vehicles.decode(stock, wmi, makes, plants, models).collect()
    assert {(r.vin, r.model_year, r.plant_name) for r in dec} == {("SAJAJ4FX8LCP55916", "2020", "Plant"),
                                                                 ("SAJAJ4FX8LCP5591", "2020", "Plant")}
    assert len([r for r in dec if r.vin == "SAJAJ4FX8LCP55916"]) == 2
    filled = vehicles.backfill(vehicles.stock_table(stock), vehicles.decode(stock, wmi, makes, plants, models))
    assert all(r.manuf_name is None for r in filled.collect())
