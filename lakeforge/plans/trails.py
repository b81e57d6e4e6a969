"""Trails: Parquet points and GeoJSON files to lines, lengths, bounds and exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from ..functions import documents as doc
from ..functions import geo
from ..operators.changes import publish, rewrite_table, update_where
from ..operators.windows import with_next
from ..session import fresh_location
from ..sources.tables import read_table

COORD_TYPE = "decimal(11,8)"

PUBLISHED_SCHEMA = StructType([
    StructField("point_id", LongType()),
    StructField("trail_name", StringType()),
    StructField("coord_pair", StringType()),
    StructField("distance_to_melanies", DecimalType(20, 10)),
    StructField("user_name", StringType()),
])


# ------------------------------------------------------------------ Parquet points

def typed_points(points: DataFrame, lng_column: str = "latitude", lat_column: str = "longitude") -> DataFrame:
    """Points with fixed-scale coordinates and a 'lng lat' text pair.

    The delivered files label the columns the wrong way round, so by default
    longitude is read from ``latitude`` and latitude from ``longitude``.
    """
    lng = F.col(lng_column).cast(COORD_TYPE)
    lat = F.col(lat_column).cast(COORD_TYPE)
    return points.select(F.col("sequence_1").alias("point_id"), "trail_name",
                         lng.alias("lng"), lat.alias("lat")) \
        .withColumn("coord_pair", F.concat(F.col("lng").cast("string"), F.lit(" "), F.col("lat").cast("string")))


def point_wkt(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("coord_pair").isNotNull()).select(
        "trail_name", "point_id", F.concat(F.lit("POINT("), F.col("coord_pair"), F.lit(")")).alias("trail_point"))


def points_with_distance(typed: DataFrame, cafe: tuple[float, float] = (geo.CAFE_LNG, geo.CAFE_LAT)) -> DataFrame:
    return typed.withColumn("distance_to_melanies", geo.distance_to("lng", "lat", cafe))


# Points per chunk when a trail's vertices are assembled in parallel pieces.
LINE_CHUNK_POINTS = 2048


def assembled_lines(typed: DataFrame, chunk_points: int = LINE_CHUNK_POINTS) -> DataFrame:
    """Per trail: ordered vertices as WKT and GeoJSON text, length, count and bounds.

    Vertices are ordered by point id (copies of a point are consecutive) and
    processed in chunks of ``chunk_points`` ids, so a trail with a very
    large share of all points is still spread over many tasks: segment
    lengths come from ``lag`` inside each chunk plus one joining segment
    between consecutive chunks, and the texts are joined per chunk first,
    then per trail.
    """
    pts = typed.where(F.col("coord_pair").isNotNull()).select(
        "trail_name", "point_id", "lng", "lat", "coord_pair",
        F.floor(F.col("point_id") / chunk_points).alias("_chunk"))
    order = ["point_id", "lng", "lat"]
    w = Window.partitionBy("trail_name", "_chunk").orderBy(*order)
    dlng, dlat = F.col("lng").cast("double"), F.col("lat").cast("double")
    seg = pts.withColumn("_seg", F.coalesce(geo.haversine(F.lag(dlng).over(w), F.lag(dlat).over(w), dlng, dlat),
                                            F.lit(0.0)))
    point = F.struct(*[F.col(c) for c in order])
    pair = F.concat(F.lit("["), F.col("lng").cast("string"), F.lit(","), F.col("lat").cast("string"), F.lit("]"))
    # Grouping by (trail, chunk) reuses the window's partitioning, so texts and
    # sums of a chunk are built without another shuffle of the points.
    chunks = seg.groupBy("trail_name", "_chunk").agg(
        F.sum("_seg").alias("_inner"), F.count(F.lit(1)).alias("_n"),
        F.min(point).alias("_first"), F.max(point).alias("_last"),
        F.min("lng").alias("_minx"), F.max("lng").alias("_maxx"), F.min("lat").alias("_miny"), F.max("lat").alias("_maxy"),
        F.sort_array(F.collect_list(F.struct(point.alias("k"), F.col("coord_pair").alias("w"), pair.alias("g"))))
        .alias("_items"))
    chunks = chunks.withColumn("_wkt", F.array_join(F.transform("_items", lambda x: x["w"]), ",")) \
        .withColumn("_gj", F.array_join(F.transform("_items", lambda x: x["g"]), ",")).drop("_items")
    prev = F.lag("_last").over(Window.partitionBy("trail_name").orderBy("_chunk"))
    joins = chunks.withColumn("_prev", prev).withColumn("_join", F.coalesce(geo.haversine(
        F.col("_prev.lng").cast("double"), F.col("_prev.lat").cast("double"),
        F.col("_first.lng").cast("double"), F.col("_first.lat").cast("double")), F.lit(0.0)))
    lines = joins.groupBy("trail_name").agg(
        (F.sum("_inner") + F.sum("_join")).alias("trail_length"), F.sum("_n").cast("bigint").alias("point_count"),
        F.min("_minx").cast("double").alias("min_eastwest"), F.max("_maxx").cast("double").alias("max_eastwest"),
        F.min("_miny").cast("double").alias("min_northsouth"), F.max("_maxy").cast("double").alias("max_northsouth"),
        F.sort_array(F.collect_list(F.struct("_chunk", "_wkt", "_gj"))).alias("_parts"))
    return lines.select(
        "trail_name",
        F.concat(F.lit("LINESTRING("), F.array_join(F.transform("_parts", lambda x: x["_wkt"]), ","),
                 F.lit(")")).alias("wkt"),
        F.concat(F.lit('{"coordinates":['), F.array_join(F.transform("_parts", lambda x: x["_gj"]), ","),
                 F.lit('],"type":"LineString"}')).alias("geojson"),
        "trail_length", "point_count", "min_eastwest", "max_eastwest", "min_northsouth", "max_northsouth")


def trail_climbs(points: DataFrame, lng_column: str = "latitude", lat_column: str = "longitude") -> DataFrame:
    """Length, metres climbed and descended, and height range of each trail, from points in order; copies count once.

    Each point meets its successor within chunks of point numbers, so a very long trail is spread over many tasks.
    """
    own = {"point_id": "sequence_1", "lng": lng_column, "lat": lat_column, "elevation": "elevation"}
    located = points.where(F.col(lng_column).isNotNull() & F.col(lat_column).isNotNull())
    single = located.groupBy("trail_name", "sequence_1").agg(F.min(F.struct(*[F.col(c).alias(name) for name, c in own.items()])).alias("p"))
    order = {c: (F.col(f"p.{c}").cast(COORD_TYPE).cast("double") if c in ("lng", "lat") else F.col(f"p.{c}")) for c in own}
    paired = with_next(single.select("trail_name", F.struct(*[v.alias(c) for c, v in order.items()]).alias("p")), ["trail_name"],
                       {c: F.col(f"p.{c}") for c in own}, F.floor(F.col("p.point_id") / LINE_CHUNK_POINTS))
    rise = F.coalesce(F.col("next.elevation") - F.col("p.elevation"), F.lit(0.0))
    step = geo.haversine(F.col("p.lng"), F.col("p.lat"), F.col("next.lng"), F.col("next.lat"))
    return paired.groupBy("trail_name").agg(
        F.coalesce(F.sum(step), F.lit(0.0)).alias("trail_length"), F.sum(F.greatest(rise, F.lit(0.0))).alias("ascent"),
        F.sum(F.greatest(-rise, F.lit(0.0))).alias("descent"), F.min("p.elevation").alias("lowest"), F.max("p.elevation").alias("highest"))


def wkt_shapes(shapes: DataFrame) -> DataFrame:
    """Kind, vertices, length and bounds of shapes delivered as WKT (``shape_name``, ``wkt``).

    A polygon's length is that of all its rings.  Text that is no point, line or polygon gives NULLs.
    """
    read = shapes.select("shape_name", geo.shape_kind("wkt").alias("kind"), geo.shape_rings("wkt").alias("rings")) \
        .withColumn("positions", F.flatten("rings"))
    length = F.aggregate(F.transform("rings", geo.line_length), F.lit(0.0), lambda total, ring: total + ring)
    return read.select("shape_name", "kind", F.when(F.col("kind").isNotNull(), F.size("positions")).cast("bigint").alias("vertices"), length.alias("length"),
                       F.array_min(geo.lngs("positions")).alias("min_lng"), F.array_max(geo.lngs("positions")).alias("max_lng"),
                       F.array_min(geo.lats("positions")).alias("min_lat"), F.array_max(geo.lats("positions")).alias("max_lat"))


# ------------------------------------------------------------------ GeoJSON files

def _positions(geometry: Column) -> Column:
    """Positions of a LineString, or the single position of a Point; NULL otherwise."""
    kind = F.try_variant_get(geometry, "$.type", "string")
    line = F.try_variant_get(geometry, "$.coordinates", "array<array<double>>")
    point = F.try_variant_get(geometry, "$.coordinates", "array<double>")
    return F.when(kind == "LineString", line).when(kind == "Point", F.when(point.isNotNull(), F.array(point)))


def _length(geometry: Column) -> Column:
    kind = F.try_variant_get(geometry, "$.type", "string")
    return F.when(kind == "LineString", geo.line_length(_positions(geometry))) \
        .when(kind == "Point", F.lit(0.0))


def _bounds(positions: Column) -> list[Column]:
    return [F.array_min(geo.lngs(positions)).alias("min_eastwest"),
            F.array_max(geo.lngs(positions)).alias("max_eastwest"),
            F.array_min(geo.lats(positions)).alias("min_northsouth"),
            F.array_max(geo.lats(positions)).alias("max_northsouth")]


def geojson_documents(files: DataFrame) -> DataFrame:
    return files.select("file_name", doc.parse_document("geojson").alias("doc"))


def first_features(files: DataFrame) -> DataFrame:
    """The first feature of each file with its JSON parts, length, CRS name and whole document."""
    d = geojson_documents(files)
    geometry = F.try_variant_get("doc", "$.features[0].geometry", "variant")
    return d.select(
        "file_name",
        doc.field("doc", "$.features[0].properties.Name").alias("feature_name"),
        doc.json_text("doc", "$.features[0].geometry.coordinates").alias("feature_coordinates"),
        doc.json_text("doc", "$.features[0].geometry").alias("geometry"),
        _length(geometry).alias("trail_length"),
        doc.json_text("doc", "$.features[0].properties").alias("feature_properties"),
        doc.field("doc", "$.crs.properties.name").alias("specs"),
        F.to_json("doc").alias("whole_object"),
        *_bounds(_positions(geometry)))


def all_features(files: DataFrame) -> DataFrame:
    """One row per feature of every file, with kind, vertex count, length and bounds."""
    d = geojson_documents(files)
    feats = d.select("file_name", F.posexplode(F.try_variant_get("doc", "$.features", "array<variant>"))
                     .alias("feature_index", "f"))
    geometry = F.try_variant_get("f", "$.geometry", "variant")
    positions = _positions(geometry)
    return feats.select(
        "file_name", F.col("feature_index").cast("int"),
        doc.field("f", "$.properties.Name").alias("feature_name"),
        doc.field("f", "$.geometry.type").alias("geometry_type"),
        F.size(positions).cast("int").alias("point_count"),
        _length(geometry).alias("trail_length"),
        *_bounds(positions))


def lengths_by_surface(files: DataFrame) -> DataFrame:
    """Features, line features and total line length per GeoJSON ``surface`` property (NULL is a group)."""
    d = geojson_documents(files)
    feats = d.select(F.explode(F.try_variant_get("doc", "$.features", "array<variant>")).alias("f"))
    geometry = F.try_variant_get("f", "$.geometry", "variant")
    rows = feats.select(doc.field("f", "$.properties.surface").alias("surface"),
                        doc.field("f", "$.geometry.type").alias("kind"), _length(geometry).alias("len"))
    return rows.groupBy("surface").agg(
        F.count(F.lit(1)).alias("features"),
        F.sum(F.when(F.col("kind") == "LineString", 1).otherwise(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("kind") == "LineString", F.col("len"))), F.lit(0.0)).alias("total_length"))


def vertices(files: DataFrame) -> DataFrame:
    """One row per position of each LineString or Point feature, with optional altitude."""
    d = geojson_documents(files)
    feats = d.select("file_name", F.posexplode(F.try_variant_get("doc", "$.features", "array<variant>"))
                     .alias("feature_index", "f"))
    pts = feats.select("file_name", "feature_index",
                       F.posexplode(_positions(F.try_variant_get("f", "$.geometry", "variant")))
                       .alias("vertex_index", "p"))
    return pts.select(
        "file_name", F.col("feature_index").cast("int"), F.col("vertex_index").cast("int"),
        F.try_element_at("p", F.lit(1)).alias("lng"), F.try_element_at("p", F.lit(2)).alias("lat"),
        F.try_element_at("p", F.lit(3)).alias("alt"))


def trails_and_boundaries(files: DataFrame, typed: DataFrame) -> DataFrame:
    """GeoJSON first features and Parquet trails in one table with length and bounds."""
    cols = ["feature_name", "trail_length", "min_eastwest", "max_eastwest", "min_northsouth", "max_northsouth"]
    gj = first_features(files).select(F.lit("geojson").alias("source"), *cols)
    pq = assembled_lines(typed).select(F.lit("parquet").alias("source"),
                                       F.col("trail_name").alias("feature_name"), *cols[1:])
    return gj.unionByName(pq)


def bounding_polygon(trails: DataFrame) -> DataFrame:
    """One closed WKT box (NW, NE, SE, SW, NW) around every trail's bounds."""
    b = trails.agg(F.min("min_eastwest").alias("western_edge"), F.max("max_eastwest").alias("eastern_edge"),
                   F.min("min_northsouth").alias("southern_edge"), F.max("max_northsouth").alias("northern_edge"))
    w, e, s, n = (geo.fixed_text(c) for c in ["western_edge", "eastern_edge", "southern_edge", "northern_edge"])
    def corner(x, y):
        return F.concat(x, F.lit(" "), y)

    ring = F.concat(F.lit("POLYGON(("), corner(w, n), F.lit(","), corner(e, n), F.lit(","), corner(e, s),
                    F.lit(","), corner(w, s), F.lit(","), corner(w, n), F.lit("))"))
    return b.select("*", ring.alias("my_polygon"))


def published_rows(view: DataFrame, user: str) -> DataFrame:
    """Rows shaped for the published table: id, trail, pair, decimal distance, user."""
    return view.select("point_id", "trail_name", "coord_pair",
                       F.col("distance_to_melanies").cast("decimal(20,10)").alias("distance_to_melanies"),
                       F.lit(user).alias("user_name"))


def rename_publisher(published: DataFrame, point_id: int = 1, user: str = "I am amazing") -> DataFrame:
    return update_where(published, F.col("point_id") == point_id, {"user_name": F.lit(user)})


# ------------------------------------------------------------------ jobs over a table folder

def _typed(spark: SparkSession, folder: str) -> DataFrame:
    return typed_points(read_table(spark, folder, "trail_points"))


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trail_geojson")


def typed_trail_points(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(spark, folder).orderBy("point_id")


def trail_point_wkt(spark: SparkSession, folder: str) -> DataFrame:
    return point_wkt(_typed(spark, folder))


def trail_linestrings(spark: SparkSession, folder: str) -> DataFrame:
    return assembled_lines(_typed(spark, folder)).select(
        "trail_name", F.col("wkt").alias("my_linestring"), "trail_length", "point_count")


def trail_geojson_lines(spark: SparkSession, folder: str) -> DataFrame:
    return assembled_lines(_typed(spark, folder)).select(
        F.col("trail_name").alias("feature_name"), F.col("geojson").alias("geometry"), "trail_length")


def geojson_first_features(spark: SparkSession, folder: str) -> DataFrame:
    return first_features(_files(spark, folder)).drop(
        "min_eastwest", "max_eastwest", "min_northsouth", "max_northsouth")


def geojson_all_features(spark: SparkSession, folder: str) -> DataFrame:
    return all_features(_files(spark, folder))


def geojson_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return vertices(_files(spark, folder))


def trail_lengths_by_surface(spark: SparkSession, folder: str) -> DataFrame:
    return lengths_by_surface(_files(spark, folder))


def trails_with_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    return trails_and_boundaries(_files(spark, folder), _typed(spark, folder))


def trails_bounding_polygon(spark: SparkSession, folder: str) -> DataFrame:
    return bounding_polygon(trails_and_boundaries(_files(spark, folder), _typed(spark, folder)))


def published_trail_points(spark: SparkSession, folder: str, user: str = "trail_publisher") -> DataFrame:
    """Publish points with distance into the declared schema at a new location."""
    rows = published_rows(points_with_distance(_typed(spark, folder)), user)
    return publish(rows, PUBLISHED_SCHEMA, fresh_location(spark, "published_trail_points"))


def update_published_points(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, then rewrite the published table with the renamed rows."""
    location = fresh_location(spark, "published_trail_points")
    publish(published_rows(points_with_distance(_typed(spark, folder)), "trail_publisher"),
            PUBLISHED_SCHEMA, location)
    return rewrite_table(rename_publisher(spark.read.parquet(location)), "published_trail_points")


def trail_climb_table(spark: SparkSession, folder: str) -> DataFrame:
    return trail_climbs(read_table(spark, folder, "trail_points"))
