"""A county for events that the feed gives none, taken from the nearest event with one, however far away.

The globe lies in a grid of cubes, and every four cubes along each edge form one of the next coarser grid.  The search
goes from the coarsest grid to the finest.  On each, a place keeps only the cubes that can still hold its nearest event: those
that begin no farther away than some known event.  Each place thus meets a few cubes per grid, never all events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.nearby import EARTH_RADIUS, globe_point, usable_position
from roadpulse.sources.tables import stored

FINEST = 50.0  # metres along the edge of the finest cubes
COARSEST_GRID = 9  # its cubes are longer than the earth's radius, so eight of them hold the globe
BROADCAST_GRID = 6  # from this grid on, the earth's surface meets fewer than 100,000 cubes, whatever the data
AXES = "xyz"


def lacks_county(county: Column) -> Column:
    return F.coalesce(county.rlike(r"^(?U)\s*$") | (county == "Unknown"), F.lit(True))


def _cube(point: Column, grid) -> Column:
    edge = FINEST * F.pow(F.lit(4.0), F.lit(grid) if isinstance(grid, int) else grid)
    return F.struct(*[F.floor(point[a] / edge).alias(a) for a in AXES])


def _length(sides: list[Column]) -> Column:
    return F.sqrt(sum((side * side for side in sides), F.lit(0.0)))


def _beginning_of(cube: Column, grid: int, point: Column) -> Column:
    """Distance from a point to the nearest place inside a cube."""
    edge = FINEST * 4.0**grid
    return _length([F.greatest(cube[a] * edge - point[a], point[a] - (cube[a] + 1) * edge, F.lit(0.0)) for a in AXES])


def _between(a: Column, b: Column) -> Column:
    return _length([a[axis] - b[axis] for axis in AXES])


def _surface_km(a: Column, b: Column) -> Column:
    """Great-circle distance, exact for near and for opposite points."""
    return 2 * EARTH_RADIUS / 1000 * F.atan2(_between(a, b), _length([a[axis] + b[axis] for axis in AXES]))


def nearest_given(places: DataFrame, givers: DataFrame) -> DataFrame:
    """``(place, value, distance_km)``: for each of ``places(place)`` the nearest of ``givers(place, value)``.  A ``place`` is a
    point as ``globe_point`` makes it; each table holds a place once."""
    grids = F.explode(F.sequence(F.lit(0), F.lit(COARSEST_GRID))).alias("grid")
    cubes = givers.select("place", grids).groupBy("grid", _cube(F.col("place"), F.col("grid")).alias("cube")).agg(
        F.min("place").alias("known"))
    cubes = stored(cubes, "cubes")
    left = places.select("place", F.explode(F.array(*[F.struct(*[F.lit(i >> n & 1).cast("long") - 1 for n in range(3)])
                                                      for i in range(8)])).alias("outer"))
    for grid in range(COARSEST_GRID, -1, -1):
        outer = F.col("cube") if grid == COARSEST_GRID else F.struct(*[F.shiftright(F.col("cube")[a], 2).alias(a) for a in AXES])
        inner = cubes.where(F.col("grid") == grid).select(outer.alias("_outer"), "cube", "known")
        if grid >= BROADCAST_GRID:
            inner = F.broadcast(inner)
        met = left.join(inner, F.col("outer") == F.col("_outer"))
        reach = F.min(_between(F.col("place"), F.col("known"))).over(Window.partitionBy("place"))
        met = met.select("place", "cube", _beginning_of(F.col("cube"), grid, F.col("place")).alias("begins"), reach.alias("reach"))
        left = met.where(F.col("begins") <= F.col("reach") + 0.001).select("place", F.col("cube").alias("outer"))
    inside = givers.select(F.col("place").alias("giver"), "value", _cube(F.col("place"), 0).alias("cube"))
    pairs = left.join(inside, F.col("outer") == F.col("cube"))
    nearest = pairs.groupBy("place").agg(F.min_by(F.struct("giver", "value"), F.struct(
        _between(F.col("place"), F.col("giver")), "giver")).alias("found"))
    return nearest.select("place", "found.value", _surface_km(F.col("place"), F.col("found.giver")).alias("distance_km"))


def fill_missing_county(events: DataFrame) -> DataFrame:
    """``(ID, EventType, County, distance_km)`` for the rows of the event dimension whose county is null, blank or
    'Unknown'.  Events without a usable position neither give nor get a county.  Of several events at one place the smallest
    ``ID`` gives its county, then the smallest type, null last."""
    place = F.when(usable_position(F.col("Latitude"), F.col("Longitude")), globe_point(F.col("Latitude"), F.col("Longitude")))
    rows = stored(events.select("ID", "EventType", "County", place.alias("place"), lacks_county(F.col("County")).alias("lacks")), "places")
    placed = rows.where(F.col("place").isNotNull())
    first = F.struct("ID", F.col("EventType").isNull(), "EventType")
    givers = placed.where(~F.col("lacks")).groupBy("place").agg(F.min_by("County", first).alias("value"))
    found = nearest_given(placed.where("lacks").select("place").distinct(), stored(givers, "givers"))
    return rows.where("lacks").drop("County").join(found, "place", "left").select(
        "ID", "EventType", F.col("value").alias("County"), "distance_km")
