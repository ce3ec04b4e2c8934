"""The nearest business area of every located event, without any new lookup.

Both events and areas may be many, so neither side is broadcast and no event
is compared with all areas.  Places are points of the unit sphere in a cube
that is cut into ever smaller cells.  At each level, every cell with events
keeps only those cells with areas that can hold the nearest one of some event
inside it: no farther off than another is at most.  How many stay depends on
the geometry, not on the number of events or areas.  As soon as few areas are
left for a cell, its events are compared with them one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.places import event_cells
from adlens.session import bounded_broadcast, checkpoint_root, join_back
from adlens.sources import geo

EARTH_METRES = 6_371_000.0
AXES = ("x", "y", "z")
# The smallest cells have edges of 20 centimetres.
DEPTH = 26
BITS_PER_LEVEL = 2


def metres_between(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance on a sphere, exact for close points too."""
    a, b = F.radians(lat1), F.radians(lat2)
    across = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return F.asin(F.sqrt(F.least(across, F.lit(1.0)))) * (2 * EARTH_METRES)


def _on_sphere(places: DataFrame) -> DataFrame:
    """Adds the place's smallest cell as ``x``, ``y`` and ``z``."""
    lon, lat = F.radians("lon"), F.radians("lat")
    at = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    size = 1 << DEPTH
    return places.withColumns({c: F.least(F.floor((v + 1) * (size // 2)), F.lit(size - 1)).cast("long")
                               for c, v in at.items()})


def _cell(prefix: str, bits: int) -> list[Column]:
    """The cell at a level of ``bits`` bits, as ``<prefix>x``, ``<prefix>y`` and ``<prefix>z``."""
    return [F.shiftright(c, DEPTH - bits).alias(prefix + c) for c in AXES]


def _children(cells: DataFrame, prefix: str) -> DataFrame:
    """Cells with the one they lie in, a level up, as ``_<prefix>x`` and so on."""
    return cells.select("*", *[F.shiftright(prefix + c, BITS_PER_LEVEL).alias(f"_{prefix}{c}") for c in AXES])


def nearest_places(places: DataFrame, areas: DataFrame, few: int = 256) -> DataFrame:
    """``(lon, lat, area, metres)`` for each distinct ``(lon, lat)`` of ``places``.

    ``areas`` has one ``(lon, lat, area)`` for each place.  Of areas equally
    near, to a millionth of a metre, the smallest name is taken.  ``few`` is
    the number of areas from which a cell's events are compared with each.
    Without areas there are no rows.
    """
    checkpoint_root(places.sparkSession)
    places = _on_sphere(places.select("lon", "lat").distinct()).checkpoint()
    areas = _on_sphere(areas).checkpoint()
    e, a = [f"e{c}" for c in AXES], [f"a{c}" for c in AXES]
    # The whole cube is the one cell above the first level.
    left = places.sparkSession.range(1).select(*[F.lit(0).cast("long").alias(f"_{c}") for c in e + a])
    gaps = [F.abs(F.col(f"e{c}") - F.col(f"a{c}")) for c in AXES]
    least = sum((F.pow(F.greatest(g - 1, F.lit(0)), 2) for g in gaps), F.lit(0))
    most = sum((F.pow(g + 1, 2) for g in gaps), F.lit(0))
    same = Window.partitionBy(*e)
    found = []
    for bits in range(BITS_PER_LEVEL, DEPTH + 1, BITS_PER_LEVEL):
        with_events = _children(places.select(*_cell("e", bits)).distinct(), "e")
        with_areas = _children(areas.groupBy(*_cell("a", bits)).agg(F.count(F.lit(1)).alias("n")), "a")
        pairs = left.join(with_events, [f"_{c}" for c in e]).join(with_areas, [f"_{c}" for c in a]) \
            .select(*e, *a, "n", least.alias("least"), F.min(most).over(same).alias("bound")).where("least <= bound") \
            .select(*e, *a, F.sum("n").over(same).alias("n")).checkpoint()
        done = pairs if bits == DEPTH else pairs.where(F.col("n") <= few)
        near = done.join(areas.select(*_cell("a", bits), F.col("lon").alias("to_lon"), F.col("lat").alias("to_lat"), "area"), a)
        found.append(places.select("lon", "lat", *_cell("e", bits)).join(near, e).select("lon", "lat", "to_lon", "to_lat", "area"))
        left = pairs.where(F.col("n") > few).select(*[F.col(c).alias(f"_{c}") for c in e + a])
        if left.isEmpty():
            break
    metres = metres_between(F.col("lon"), F.col("lat"), F.col("to_lon"), F.col("to_lat"))
    return reduce(DataFrame.unionByName, found).withColumn("metres", metres) \
        .groupBy("lon", "lat").agg(F.min(F.struct(F.round("metres", 6).alias("about"), "area", "metres")).alias("best")) \
        .select("lon", "lat", "best.area", "best.metres")


def nearest_business_area(events: DataFrame, responses: DataFrame) -> DataFrame:
    """``(sessionid, area, metres)`` for every located event.

    The areas are those that any usable geocoder answer names with a location.
    Without one, ``area`` and ``metres`` are NULL.
    """
    located = event_cells(events).select("sessionid", "lon", "lat")
    best = nearest_places(located, geo.area_points(responses)).checkpoint()
    side, small = bounded_broadcast(best)
    joined = located.join(side, ["lon", "lat"], "left") if small else join_back(located, side, "lon", "lat", how="left")
    return joined.select("sessionid", "area", "metres")


# The same by comparing each place with all areas, as SQL over views named bid_events and geo_responses.
def _nearest_sql() -> str:
    from adlens.operators.places import EVENT_CELLS_SQL
    return f"""
WITH located AS MATERIALIZED ({EVENT_CELLS_SQL}), areas AS MATERIALIZED ({geo.AREA_POINTS_SQL}),
measured AS (
  SELECT p.lon, p.lat, a.area, 2 * {EARTH_METRES} * asin(sqrt(least(1, pow(sin(radians(a.lat - p.lat) / 2), 2)
    + cos(radians(p.lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - p.lon) / 2), 2)))) AS metres
  FROM (SELECT DISTINCT lon, lat FROM located) p, areas a),
best AS (SELECT lon, lat, arg_min({{'area': area, 'metres': metres}}, (round(metres, 6), area)) AS b FROM measured GROUP BY lon, lat)
SELECT l.sessionid, b.b.area AS area, b.b.metres AS metres FROM located l LEFT JOIN best b ON b.lon = l.lon AND b.lat = l.lat
"""


NEAREST_BUSINESS_AREA_SQL = _nearest_sql()
