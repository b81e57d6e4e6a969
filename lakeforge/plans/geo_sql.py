"""Expected results as DuckDB SQL, stating what the trail and place jobs return.

Distances are spelled out as the haversine formula; NULL coordinates are
guarded first because DuckDB's ``least`` skips NULLs.
"""


def _hav(lng1: str, lat1: str, lng2: str, lat2: str) -> str:
    return (f"CASE WHEN {lng1} IS NULL OR {lat1} IS NULL OR {lng2} IS NULL OR {lat2} IS NULL THEN NULL ELSE "
            f"2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin(radians(({lat2})::DOUBLE - ({lat1})::DOUBLE) / 2), 2) "
            f"+ cos(radians(({lat1})::DOUBLE)) * cos(radians(({lat2})::DOUBLE)) "
            f"* pow(sin(radians(({lng2})::DOUBLE - ({lng1})::DOUBLE) / 2), 2)))) END")


_CAFE = ("-104.97300245114094", "39.76471253574085")
_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_POINT = rf"^\s*POINT\s*\(\s*({_NUM})\s+({_NUM})\s*\)\s*$"

_PLACES = f"""pl AS (
  SELECT *, CAST(regexp_extract(coordinates, '{_POINT}', 1) AS DOUBLE) AS lng0,
         CAST(regexp_extract(coordinates, '{_POINT}', 2) AS DOUBLE) AS lat0
  FROM places),
pd AS (
  SELECT *, CASE WHEN regexp_matches(coordinates, '{_POINT}') THEN lng0 END AS lng,
         CASE WHEN regexp_matches(coordinates, '{_POINT}') THEN lat0 END AS lat
  FROM pl),
pdist AS (SELECT *, {_hav(_CAFE[0], _CAFE[1], 'lng', 'lat')} AS distance_to_melanies FROM pd)"""

PLACE_DISTANCES = f"""WITH {_PLACES}
SELECT place_id, name, lng, lat, distance_to_melanies FROM pdist"""

NEARBY_COMPETITORS = f"""WITH {_PLACES}
SELECT place_id, name, cuisine, distance_to_melanies FROM pdist
WHERE (amenity IN ('fast_food', 'cafe', 'restaurant', 'juice_bar')
       AND (contains(lower(name), 'jamba') OR contains(lower(name), 'juice') OR contains(lower(name), 'superfruit')))
   OR contains(cuisine, 'smoothie') OR contains(cuisine, 'juice')"""

SHOP_PLACES_BY_DISTANCE = f"""WITH {_PLACES}
SELECT place_id, name, distance_to_melanies, coordinates AS location_wkt FROM pdist WHERE shop = 'bakery'"""

_TYPED = """typed AS (
  SELECT sequence_1 AS point_id, trail_name, CAST(latitude AS DECIMAL(11,8)) AS lng,
         CAST(longitude AS DECIMAL(11,8)) AS lat,
         CAST(CAST(latitude AS DECIMAL(11,8)) AS VARCHAR) || ' ' || CAST(CAST(longitude AS DECIMAL(11,8)) AS VARCHAR) AS coord_pair
  FROM trail_points)"""

PLACES_NEAR_TRAILS = f"""WITH {_TYPED}, {_PLACES},
pts AS (SELECT DISTINCT trail_name, lng::DOUBLE AS plng, lat::DOUBLE AS plat FROM typed WHERE lng IS NOT NULL AND lat IS NOT NULL),
hits AS (SELECT DISTINCT p.trail_name, q.place_id FROM pts p JOIN pdist q
         ON q.lat BETWEEN p.plat - 0.01 AND p.plat + 0.01
        AND {_hav('p.plng', 'p.plat', 'q.lng', 'q.lat')} <= 200)
SELECT t.trail_name, count(h.place_id) AS places_within
FROM (SELECT DISTINCT trail_name FROM pts) t LEFT JOIN hits h USING (trail_name) GROUP BY t.trail_name"""

TYPED_TRAIL_POINTS = f"""WITH {_TYPED} SELECT * FROM typed"""

TRAIL_POINT_WKT = f"""WITH {_TYPED}
SELECT trail_name, point_id, 'POINT(' || coord_pair || ')' AS trail_point FROM typed WHERE coord_pair IS NOT NULL"""

_SEGMENTS = f"""seg AS (
  SELECT *, lag(lng) OVER w AS plng, lag(lat) OVER w AS plat
  FROM typed WHERE coord_pair IS NOT NULL WINDOW w AS (PARTITION BY trail_name ORDER BY point_id))"""

TRAIL_LINESTRINGS = f"""WITH {_TYPED}, {_SEGMENTS}
SELECT trail_name, 'LINESTRING(' || string_agg(coord_pair, ',' ORDER BY point_id) || ')' AS my_linestring,
       sum(coalesce({_hav('plng', 'plat', 'lng', 'lat')}, 0)) AS trail_length, count(*) AS point_count
FROM seg GROUP BY trail_name"""

TRAIL_GEOJSON_LINES = f"""WITH {_TYPED}, {_SEGMENTS}
SELECT trail_name AS feature_name,
       '{{"coordinates":[' || string_agg('[' || CAST(lng AS VARCHAR) || ',' || CAST(lat AS VARCHAR) || ']', ',' ORDER BY point_id)
         || '],"type":"LineString"}}' AS geometry,
       sum(coalesce({_hav('plng', 'plat', 'lng', 'lat')}, 0)) AS trail_length
FROM seg GROUP BY trail_name"""

_FEATURES = """docs AS (SELECT file_name, CAST(geojson AS JSON) AS d FROM trail_geojson WHERE json_valid(geojson)),
feats AS (
  SELECT file_name, CAST(i AS INTEGER) AS feature_index, json_extract(d, '$.features[' || i || ']') AS f
  FROM docs, range(CAST(coalesce(json_array_length(d, '$.features'), 0) AS BIGINT)) t(i)),
verts AS (
  SELECT file_name, feature_index, CAST(0 AS INTEGER) AS vertex_index,
         CAST(json_extract(f, '$.geometry.coordinates[0]') AS DOUBLE) AS lng,
         CAST(json_extract(f, '$.geometry.coordinates[1]') AS DOUBLE) AS lat,
         CAST(json_extract(f, '$.geometry.coordinates[2]') AS DOUBLE) AS alt
  FROM feats WHERE json_extract_string(f, '$.geometry.type') = 'Point'
  UNION ALL
  SELECT file_name, feature_index, CAST(j AS INTEGER),
         CAST(json_extract(f, '$.geometry.coordinates[' || j || '][0]') AS DOUBLE),
         CAST(json_extract(f, '$.geometry.coordinates[' || j || '][1]') AS DOUBLE),
         CAST(json_extract(f, '$.geometry.coordinates[' || j || '][2]') AS DOUBLE)
  FROM feats, range(CAST(coalesce(json_array_length(f, '$.geometry.coordinates'), 0) AS BIGINT)) t(j)
  WHERE json_extract_string(f, '$.geometry.type') = 'LineString')"""

GEOJSON_VERTICES = f"""WITH {_FEATURES} SELECT * FROM verts"""

_FEATURE_STATS = f"""fstats AS (
  SELECT file_name, feature_index, count(*) AS n,
         sum(coalesce({_hav('plng', 'plat', 'lng', 'lat')}, 0)) AS len,
         min(lng) AS min_eastwest, max(lng) AS max_eastwest, min(lat) AS min_northsouth, max(lat) AS max_northsouth
  FROM (SELECT *, lag(lng) OVER w AS plng, lag(lat) OVER w AS plat FROM verts
        WINDOW w AS (PARTITION BY file_name, feature_index ORDER BY vertex_index))
  GROUP BY file_name, feature_index)"""

GEOJSON_ALL_FEATURES = f"""WITH {_FEATURES}, {_FEATURE_STATS}
SELECT f.file_name, f.feature_index, json_extract_string(f.f, '$.properties.Name') AS feature_name,
       json_extract_string(f.f, '$.geometry.type') AS geometry_type, CAST(s.n AS INTEGER) AS point_count,
       CASE json_extract_string(f.f, '$.geometry.type') WHEN 'LineString' THEN s.len WHEN 'Point' THEN 0.0 END AS trail_length,
       s.min_eastwest, s.max_eastwest, s.min_northsouth, s.max_northsouth
FROM feats f LEFT JOIN fstats s USING (file_name, feature_index)"""

_BOUNDARIES = f"""{_FEATURES}, {_FEATURE_STATS}, {_TYPED}, {_SEGMENTS},
bounds AS (
  SELECT 'geojson' AS source, json_extract_string(f.f, '$.properties.Name') AS feature_name,
         CASE json_extract_string(f.f, '$.geometry.type') WHEN 'LineString' THEN s.len WHEN 'Point' THEN 0.0 END AS trail_length,
         s.min_eastwest, s.max_eastwest, s.min_northsouth, s.max_northsouth
  FROM trail_geojson g
  LEFT JOIN feats f ON f.file_name = g.file_name AND f.feature_index = 0
  LEFT JOIN fstats s ON s.file_name = g.file_name AND s.feature_index = 0
  UNION ALL
  SELECT 'parquet', trail_name, sum(coalesce({_hav('plng', 'plat', 'lng', 'lat')}, 0)),
         min(lng)::DOUBLE, max(lng)::DOUBLE, min(lat)::DOUBLE, max(lat)::DOUBLE
  FROM seg GROUP BY trail_name)"""

TRAILS_AND_BOUNDARIES = f"""WITH {_BOUNDARIES} SELECT * FROM bounds"""

TRAILS_BOUNDING_POLYGON = f"""WITH {_BOUNDARIES},
e AS (SELECT min(min_eastwest) AS w, max(max_eastwest) AS e, min(min_northsouth) AS s, max(max_northsouth) AS n FROM bounds)
SELECT w AS western_edge, e AS eastern_edge, s AS southern_edge, n AS northern_edge,
       'POLYGON((' || printf('%.8f', w) || ' ' || printf('%.8f', n) || ',' || printf('%.8f', e) || ' ' || printf('%.8f', n)
       || ',' || printf('%.8f', e) || ' ' || printf('%.8f', s) || ',' || printf('%.8f', w) || ' ' || printf('%.8f', s)
       || ',' || printf('%.8f', w) || ' ' || printf('%.8f', n) || '))' AS my_polygon
FROM e"""

PUBLISHED_TRAIL_POINTS = f"""WITH {_TYPED}
SELECT point_id, trail_name, coord_pair,
       CAST({_hav(_CAFE[0], _CAFE[1], 'lng', 'lat')} AS DECIMAL(20,10)) AS distance_to_melanies,
       'trail_publisher' AS user_name
FROM typed"""

UPDATE_PUBLISHED_POINTS = f"""SELECT point_id, trail_name, coord_pair, distance_to_melanies,
       CASE WHEN point_id = 1 THEN 'I am amazing' ELSE user_name END AS user_name
FROM ({PUBLISHED_TRAIL_POINTS})"""

TRAIL_POINTS_WITH_DISTANCE = f"""WITH {_TYPED}
SELECT *, {_hav(_CAFE[0], _CAFE[1], 'lng', 'lat')} AS distance_to_melanies FROM typed"""

TRAIL_LENGTHS_BY_SURFACE = f"""WITH {_FEATURES}, {_FEATURE_STATS}
SELECT json_extract_string(f.f, '$.properties.surface') AS surface, count(*) AS features,
       CAST(sum(CASE WHEN json_extract_string(f.f, '$.geometry.type') = 'LineString' THEN 1 ELSE 0 END) AS BIGINT) AS lines,
       coalesce(sum(CASE WHEN json_extract_string(f.f, '$.geometry.type') = 'LineString' THEN s.len END), 0.0) AS total_length
FROM feats f LEFT JOIN fstats s USING (file_name, feature_index) GROUP BY 1"""

TRAIL_CLIMBS = """
WITH p AS (SELECT trail_name, sequence_1, any_value(elevation) AS e, CAST(any_value(latitude) AS DECIMAL(11, 8))::DOUBLE AS x, CAST(any_value(longitude) AS DECIMAL(11, 8))::DOUBLE AS y
  FROM trail_points WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY trail_name, sequence_1),
n AS (SELECT *, lead(e) OVER w - e AS rise, lead(x) OVER w AS nx, lead(y) OVER w AS ny FROM p WINDOW w AS (PARTITION BY trail_name ORDER BY sequence_1))
SELECT trail_name, coalesce(sum(12742017.6 * asin(sqrt(sin(radians(ny - y) / 2) ** 2 + cos(radians(y)) * cos(radians(ny)) * sin(radians(nx - x) / 2) ** 2))), 0) AS trail_length,
  coalesce(sum(greatest(rise, 0)), 0) AS ascent, coalesce(sum(greatest(-rise, 0)), 0) AS descent, min(e) AS lowest, max(e) AS highest
FROM n GROUP BY trail_name"""
