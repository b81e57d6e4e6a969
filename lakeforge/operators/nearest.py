"""Nearest neighbours on the globe, however far away they are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_M, haversine
from .changes import rewrite_table

LEVELS = 9  # each level cuts a cell into 4 x 4 x 4; the last ones are about 50 m wide
FINEST_LEVEL = 13  # about 20 cm
AXES = ("x", "y", "z")


def _place(lng: Column, lat: Column) -> dict[str, Column]:
    """A point in a cube around the globe, whose sides run from 0 to 1.

    In space, unlike in degrees, cells are equally wide everywhere and nothing happens at the poles or
    where longitude 180 meets -180.
    """
    phi, theta = F.radians(lat), F.radians(lng)
    place = {"x": F.cos(phi) * F.cos(theta), "y": F.cos(phi) * F.sin(theta), "z": F.sin(phi)}
    return {axis: (c + 1) / 2 for axis, c in place.items()}


def _cell(lng: Column, lat: Column) -> Column:
    """The finest cell of the cube that holds a point."""
    finest = 4 ** FINEST_LEVEL
    return F.struct(*[F.least(F.floor(c * finest), F.lit(finest - 1)).cast("int").alias(axis) for axis, c in _place(lng, lat).items()])


def _at_level(cell: Column, level: int) -> Column:
    return F.struct(*[F.shiftright(cell[axis], 2 * (FINEST_LEVEL - level)).alias(axis) for axis in AXES])


def _squares(widen: int) -> Column:
    """Square of the least (-1) or greatest (1) distance between points of two cells, in cell widths."""
    apart = [F.greatest(F.abs(F.col("cell")[axis] - F.col("near")[axis]).cast("long") + widen, F.lit(0)) for axis in AXES]
    return sum((a * a for a in apart), F.lit(0))


def _level_of_few(marked: DataFrame) -> int:
    """The coarsest level at which occupied cells hold four places or fewer on average."""
    levels = range(1, FINEST_LEVEL)
    row = marked.agg(F.count(F.lit(1)), *[F.approx_count_distinct(_at_level(F.col("near"), level)) for level in levels]).first()
    return next((level for level, cells in zip(levels, row[1:]) if row[0] <= 4 * cells), FINEST_LEVEL)


def _closest(pairs: DataFrame, group: str, place_id: str, columns: list[str]) -> DataFrame:
    """The closest place of each group among pairs of a point (_lng, _lat) and a place."""
    distance = haversine(F.col("_lng"), F.col("_lat"), F.col("lng"), F.col("lat"))
    best = pairs.groupBy(group).agg(F.min(F.struct(distance.alias("distance"), place_id, *[c for c in columns if c != place_id])).alias("best"))
    return best.select(group, *[F.col(f"best.{c}").alias(c) for c in columns], "best.distance")


def _within_reach(located: DataFrame, marked: DataFrame, reach: DataFrame, group: str) -> DataFrame:
    """Pairs of points and places that lie in cells no farther apart than the group's ``reach`` in metres.

    Cells are at least four times as wide as the reach, so a point looks into one to eight of them, and so narrow that
    they hold few places, however dense the city.
    """
    half = F.col("reach") / (2 * EARTH_RADIUS_M) * (1 + 1e-6) + 1e-12
    level = F.least(F.floor(-F.log(4.0, 4 * half)), F.lit(FINEST_LEVEL)).cast("int")
    searched = located.join(reach.select(group, half.alias("_half"), level.alias("_level")), group)
    width = F.pow(F.lit(4.0), F.col("_level"))
    cells = searched.select(group, F.col("lng").alias("_lng"), F.col("lat").alias("_lat"), "_half", "_level")
    for axis, c in _place(F.col("_lng"), F.col("_lat")).items():
        low, high = [F.greatest(F.lit(0), F.least(F.floor((c + side * F.col("_half")) * width), width - 1)).cast("int") for side in (-1, 1)]
        cells = cells.withColumn(axis, F.explode(F.sequence(low, high)))
    levels = F.array(*[F.struct(F.lit(level).alias("_level"), *[_at_level(F.col("near"), level)[axis].alias(axis) for axis in AXES])
                       for level in range(LEVELS - 1, FINEST_LEVEL + 1)])
    return cells.drop("_half").join(marked.select("*", F.inline(levels)).drop("near"), ["_level", *AXES])


def _at_any_distance(located: DataFrame, marked: DataFrame, group: str) -> DataFrame:
    """Pairs of points and places among which is each group's closest pair.

    The search goes from coarse cells to fine ones.  At each level a group keeps only the pairs of occupied cells
    that may still hold its closest pair: those whose least distance does not exceed the smallest of the greatest
    distances.
    """
    # Occupied cells are far fewer than points; they are read once per level.
    point_cells = rewrite_table(located.select(group, _at_level(F.col("cell"), LEVELS).alias("cell")).distinct(), "point_cells")
    place_cells = rewrite_table(marked.select(_at_level(F.col("near"), LEVELS).alias("near")).distinct(), "place_cells")

    def coarser(cell: str, level: int) -> Column:
        return F.struct(*[F.shiftright(F.col(cell)[axis], 2 * (LEVELS - level)).alias(axis) for axis in AXES])

    pairs = point_cells.select(group, coarser("cell", 0).alias("cell")).distinct().withColumn("near", F.struct(*[F.lit(0).alias(a) for a in AXES]))
    for level in range(1, LEVELS + 1):
        finer = {side: table.select(*keys, coarser(side, level - 1).alias(side), coarser(side, level).alias("finer")).distinct()
                 for side, table, keys in (("cell", point_cells, [group]), ("near", place_cells, []))}
        finer_pairs = pairs.join(finer["near"], "near").drop("near").withColumnRenamed("finer", "near") \
            .join(finer["cell"], [group, "cell"]).drop("cell").withColumnRenamed("finer", "cell")
        # The bound is one number per group; the many pairs are made again rather than shuffled to meet it.
        bound = finer_pairs.groupBy(group).agg(F.min(_squares(1)).alias("_bound"))
        pairs = rewrite_table(finer_pairs.join(bound, group).where(_squares(-1) <= F.col("_bound")).drop("_bound"), "cell_pairs")
    left = pairs.join(located.withColumn("cell", _at_level(F.col("cell"), LEVELS)), [group, "cell"]) \
        .select(group, "near", F.col("lng").alias("_lng"), F.col("lat").alias("_lat"))
    return left.join(marked.withColumn("near", _at_level(F.col("near"), LEVELS)), "near")


def nearest(points: DataFrame, places: DataFrame, group: str, place_id: str) -> DataFrame:
    """For each ``group`` of points, the closest row of ``places`` to any of its points.

    Both tables have ``lng`` and ``lat`` (double, no NULLs).  Returns ``group``, the columns of ``places`` and
    ``distance`` in metres; equal distances go to the smallest ``place_id``.  Without places there are no rows.

    One place of each small cell is measured from the points in that cell first.  Where a group comes near one, only
    places within that distance of a point can be closer, and they are few.  All other groups search from
    coarse cells to fine ones.  So neither a far place nor a dense city makes a group meet all places.
    """
    others = [c for c in places.columns if c not in (place_id, "lng", "lat")]
    # Of places at one spot only the smallest can be the answer.
    spots = places.groupBy("lng", "lat").agg(F.min(F.struct(place_id, *others)).alias("_first")) \
        .select("lng", "lat", *[F.col(f"_first.{c}").alias(c) for c in (place_id, *others)])
    marked = rewrite_table(spots.withColumn("near", _cell(F.col("lng"), F.col("lat"))), "marked_places")
    located = points.select(group, "lng", "lat", _cell(F.col("lng"), F.col("lat")).alias("cell"))
    level = _level_of_few(marked)
    samples = marked.groupBy(_at_level(F.col("near"), level).alias("cell")).agg(F.min(F.struct("lng", "lat")).alias("_sample"))
    met = located.withColumn("cell", _at_level(F.col("cell"), level)).join(samples, "cell")
    reach = met.groupBy(group).agg(F.min(haversine(F.col("lng"), F.col("lat"), F.col("_sample.lng"), F.col("_sample.lat"))).alias("reach"))
    # Four times the reach, and a little for rounding, must fit into the widest cells of the close search.
    near = rewrite_table(reach.where(F.col("reach") < 1.99 * EARTH_RADIUS_M / 4 ** LEVELS), "groups_near_places")
    far = located.join(near, group, "left_anti")
    found = [_closest(pairs, group, place_id, places.columns) for pairs in (_within_reach(located, marked, near, group), _at_any_distance(far, marked, group))]
    return reduce(DataFrame.unionByName, found)
