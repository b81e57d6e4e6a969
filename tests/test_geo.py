"""Trail and place jobs against SQL stating their expected results, plus known distances."""

import json

import pytest
from pyspark.sql import functions as F

from lakeforge.functions import geo
from lakeforge.plans import geo_sql as sql
from lakeforge.plans import trails


def test_known_distances(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 0.0), (0.0, 0.0, 180.0, 0.0), (5.0, 5.0, 5.0, 5.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(geo.haversine(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert abs(got[0] - 111195.08) < 0.01
    assert abs(got[1] - 3.141592653589793 * 6371008.8) < 0.01
    assert got[2] == 0.0


def test_first_features_match_python(spark, small):
    rows = spark.read.parquet(f"{small}/trail_geojson.parquet").collect()
    got = {r.file_name: r for r in trails.geojson_first_features(spark, small).collect()}
    assert len(got) == len(rows)
    for r in rows:
        d = json.loads(r.geojson)
        out = got[r.file_name]
        feats = d.get("features") or []
        if not feats:
            assert out.feature_name is None and out.geometry is None
            continue
        f = feats[0]
        assert out.feature_name == f.get("properties", {}).get("Name")
        assert json.loads(out.geometry) == f["geometry"]
        assert json.loads(out.feature_properties) == f["properties"]
        assert out.specs == (d.get("crs") or {}).get("properties", {}).get("name")
        assert json.loads(out.whole_object) == d


def test_geojson_odd_shapes(spark):
    # Made-up GeoJSON documents for the test.
    docs = [
        ("a", '{"features": [{"properties": {"Name": "one"}, "geometry": {"type": "LineString", "coordinates": [[0, 0, 5]]}}]}'),
        ("b", '{"features": []}'),
        ("c", '{"features": [{"properties": {}, "geometry": {"type": "Point", "coordinates": [1, 2]}},'
              ' {"properties": {"Name": "x"}, "geometry": {"type": "Polygon", "coordinates": [[[0, 0]]]}}]}'),
    ]
    df = spark.createDataFrame(docs, "file_name string, geojson string")
    feats = {(r.file_name, r.feature_index): r for r in trails.all_features(df).collect()}
    assert feats[("a", 0)].trail_length == 0.0 and feats[("a", 0)].point_count == 1
    assert feats[("c", 0)].trail_length == 0.0 and feats[("c", 0)].min_eastwest == 1.0
    assert feats[("c", 1)].trail_length is None
    verts = trails.vertices(df).collect()
    assert sorted((v.file_name, v.alt) for v in verts) == [("a", 5.0), ("c", None)]


def test_line_chunks_do_not_change_lines(spark, small):
    typed = trails.typed_points(spark.read.parquet(f"{small}/trail_points.parquet"))
    whole = {r.trail_name: r for r in trails.assembled_lines(typed, 10**9).collect()}
    pieces = {r.trail_name: r for r in trails.assembled_lines(typed, 7).collect()}
    assert whole.keys() == pieces.keys()
    for name, r in whole.items():
        p = pieces[name]
        assert (r.wkt, r.geojson, r.point_count, r.min_eastwest, r.max_northsouth) == \
            (p.wkt, p.geojson, p.point_count, p.min_eastwest, p.max_northsouth)
        assert abs(r.trail_length - p.trail_length) < 1e-6
