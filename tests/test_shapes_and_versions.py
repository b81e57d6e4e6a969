"""WKT shapes, ordered ids and stored tables with versions.  All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from lakeforge.functions.sql_functions import register
from lakeforge.operators import versions
from lakeforge.operators.ids import assign_ids
from lakeforge.plans import orders
from lakeforge.plans.trails import wkt_shapes
from lakeforge.session import fresh_location

DEGREE = 111195.0802335329  # metres of a degree along a meridian


def test_shapes(spark):
    hole = "POLYGON((0 0,0 3,0 0),( 0 1 , 0 2 , 0 1 ))"
    rows = {"point": " point ( 1e1  -2.5 )", "line": "LineString(0 0,0 1,\t0 .5)", "single": "LINESTRING(7 8)", "hole": hole, "long": "LINESTRING(" + "0 1," * 50_000 + "0 2)",
            "null": None, "empty": "", "z": "POINT(1 2 3)", "none": "POINT EMPTY", "open": "LINESTRING(0 0,0 1", "word": "POINT(a b)", "comma": "LINESTRING(0 0,)", "flat": "POLYGON(0 0,1 1)"}
    got = {r.shape_name: tuple(r)[1:] for r in wkt_shapes(spark.createDataFrame(list(rows.items()), "shape_name string, wkt string")).collect()}
    assert got["point"] == ("POINT", 1, 0.0, 10.0, 10.0, -2.5, -2.5)
    assert got["line"] == ("LINESTRING", 3, pytest.approx(1.5 * DEGREE), 0.0, 0.0, 0.0, 1.0)
    assert got["single"] == ("LINESTRING", 1, 0.0, 7.0, 7.0, 8.0, 8.0)
    assert got["hole"] == ("POLYGON", 6, pytest.approx(8 * DEGREE), 0.0, 0.0, 0.0, 3.0)
    assert got["long"][:3] == ("LINESTRING", 50_001, pytest.approx(DEGREE))
    assert all(got[k] == (None,) * 7 for k in list(rows)[5:])


def test_point_text_is_read_alike_in_sql(spark):
    register(spark)
    texts = spark.createDataFrame([("POINT(-104 39)",), (" POINT ( -104 39 ) ",), ("POINT(1)",), (None,)], "wkt string")
    assert [r[0] is None for r in texts.selectExpr("distance_to_cafe_wkt(wkt)").collect()] == [False, True, True, True]


def test_ids_are_dense_and_ranges_even(spark):
    keys = spark.range(10_000).select((F.col("id") * 3).alias("k")).unionAll(spark.createDataFrame([(2**60,), (-5,)], "k long"))
    got = assign_ids(keys, "k", "uid", start=1, step=2, ranges=8)
    assert [r.uid for r in got.orderBy("k").collect()] == [2 * i + 1 for i in range(10_002)]
    later = assign_ids(spark.createDataFrame([(5,), (2,)], "k long"), "k", "uid", step=2, existing=got)
    assert sorted(map(tuple, later.collect())) == [(2, 20_005), (5, 20_007)]
    assert assign_ids(keys.limit(0), "k", "uid").count() == 0


def test_second_batch_leaves_stored_orders_alone(spark):
    home = fresh_location(spark, "orders")
    def picks(*rows):
        return spark.createDataFrame(rows, "pick_key long, ingredient string, name_on_order string")
    orders.take_orders(spark, picks((7, "kale", "Ann"), (3, "fig", None), (3, "date", None), (5, None, "Bo")), home)
    first = versions.current(spark, home)
    versions.replace(orders.fill_unnamed(first), home)
    before = {r.order_uid: r for r in versions.current(spark, home).collect()}
    # A version that was not written to its end does not count.
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{home}/version=3")
    orders.take_orders(spark, picks((1, "plum", "Cy"),), home)
    after = {r.order_uid: r for r in versions.current(spark, home).collect()}
    assert {i: (r.ingredients, r.order_filled, r.batch) for i, r in after.items()} == {
        1: ("date fig ", True, 1), 3: ("kale ", False, 1), 5: ("plum ", False, 2)}
    assert all(after[i] == r for i, r in before.items()) and first.where("order_filled").count() == 0
