"""Places: map cells of located events, the business-area cache, and POIs.

Coordinates are text in the log.  They are read with the lenient double rule
(surrounding spaces allowed, anything unparsable reads 0), kept when inside
the service box, and bucketed into 8-character geohash cells.  The area
cache maps a cell to business-area names; it is refreshed from geocoder
responses as a join, never by calling a service per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.geohash import in_service_box, with_cell
from adlens.functions.parse import parse_double
from adlens.functions.text import java_split_drop_trailing, not_blank
from adlens.session import bounded_broadcast
from adlens.sources import geo


def located(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Events inside the service box with ``lon``, ``lat`` and ``cell``."""
    keep = keep if keep is not None else ["sessionid"]
    pts = events.select(*keep, parse_double("long").alias("lon"), parse_double("lat").alias("lat"))
    return with_cell(pts.where(in_service_box("lon", "lat")), "lat", "lon")


def event_cells(events: DataFrame) -> DataFrame:
    """Located events: sessionid, parsed lon and lat, and cell."""
    return located(events).select("sessionid", "lon", "lat", "cell")


def cell_traffic(events: DataFrame) -> DataFrame:
    """Located events per cell."""
    return located(events, keep=[]).groupBy("cell").agg(F.count(F.lit(1)).alias("n_events"))


def usable_names(areas: Column) -> Column:
    """Stored names without NULL or blank ones; NULL stays NULL."""
    return F.filter(areas, lambda x: not_blank(x))


def has_usable_name(areas: Column) -> Column:
    """True when the stored list holds a non-blank name."""
    return F.coalesce(F.size(usable_names(areas)) > 0, F.lit(False))


def _cache_side(cache: DataFrame) -> DataFrame:
    side = cache.select(F.col("cell").alias("_cache_cell"), F.col("areas").alias("_cache_areas"),
                        F.lit(True).alias("_cache_hit"))
    side, _ = bounded_broadcast(side)
    return side


def area_enrichment(events: DataFrame, cache: DataFrame) -> DataFrame:
    """Every located event with the cached names of its cell ([] when the
    cell is cached without usable names, NULL when it is not cached)."""
    cells = event_cells(events)
    side = _cache_side(cache)
    joined = cells.join(side, cells["cell"] == side["_cache_cell"], "left")
    areas = F.when(F.col("_cache_hit"),
                   F.coalesce(usable_names(F.col("_cache_areas")), F.array().cast("array<string>")))
    return joined.select("sessionid", "cell", areas.alias("areas"))


def cells_to_resolve(events: DataFrame, cache: DataFrame) -> DataFrame:
    """Cells of located events that the cache cannot answer, with traffic.

    Events are reduced to one row per cell before meeting the cache.
    """
    traffic = cell_traffic(events)
    side = _cache_side(cache)
    joined = traffic.join(side, traffic["cell"] == side["_cache_cell"], "left")
    return joined.where(~has_usable_name(F.col("_cache_areas"))).select("cell", "n_events")


def area_tag_counts(events: DataFrame, cache: DataFrame) -> DataFrame:
    """Business-area tag weights over located events: per-cell traffic is
    joined with the cache and spread over the cell's usable names."""
    traffic = cell_traffic(events)
    side = _cache_side(cache)
    joined = traffic.join(side, traffic["cell"] == side["_cache_cell"], "inner")
    names = joined.select("n_events", F.explode(usable_names(F.col("_cache_areas"))).alias("tag"))
    return names.groupBy("tag").agg(F.sum("n_events").alias("weight"))


def best_response_areas(responses: DataFrame) -> DataFrame:
    """Per cell, the non-empty area list of the usable response with the
    smallest (long, lat, response_id)."""
    p = with_cell(geo.parsed_responses(responses), "lat", "long").select(
        "response_id", "long", "lat", "cell", geo.area_names(F.col("doc")).alias("areas"),
    ).where(F.size("areas") > 0)
    order = F.struct("long", "lat", "response_id")
    return p.groupBy("cell").agg(F.min_by("areas", order).alias("areas"))


def area_cache_refresh(events: DataFrame, cache: DataFrame, responses: DataFrame) -> DataFrame:
    """The refreshed cache: cells the cache cannot answer take the best
    response's areas (or [] to retry later); every other cached cell keeps
    its stored value.  Re-running on the result changes nothing.

    The events are reduced to their distinct cells once; one full outer join
    with the cache decides each cell, and one left join brings the answers.
    """
    seen = located(events, keep=[]).select("cell").distinct().withColumn("_seen", F.lit(True))
    stored = cache.select("cell", "areas", F.lit(True).alias("_cached"))
    both = stored.join(seen, "cell", "full")
    todo = F.coalesce(F.col("_seen"), F.lit(False)) & ~has_usable_name(F.col("areas"))
    decided = both.select("cell", "areas", todo.alias("_todo"))
    best = best_response_areas(responses).select("cell", F.col("areas").alias("_best"))
    joined = decided.join(best, "cell", "left")
    areas = F.when(F.col("_todo"), F.coalesce(F.col("_best"), F.array().cast("array<string>"))) \
        .otherwise(F.col("areas"))
    return joined.select("cell", areas.alias("areas"))


def response_areas(responses: DataFrame) -> DataFrame:
    """Area names per usable geocoder answer, keyed by cell."""
    return geo.response_areas(responses)


def poi_area_counts(responses: DataFrame) -> DataFrame:
    """Points of interest per (response, business area)."""
    return geo.poi_rows(responses).groupBy("response_id", "businessarea").agg(F.count(F.lit(1)).alias("n"))


def poi_type_counts(responses: DataFrame) -> DataFrame:
    """Category tokens of points of interest over all usable answers."""
    pois = geo.poi_rows(responses).where(F.col("type").isNotNull())
    tokens = pois.select(F.explode(java_split_drop_trailing(F.col("type"), ";")).alias("type"))
    return tokens.groupBy("type").agg(F.count(F.lit(1)).alias("n"))


# --- the same results as SQL (views bid_events, area_cache, geo_responses) --

def _located_sql() -> str:
    from adlens.functions.geohash import geohash_sql
    from adlens.functions.parse import double_sql
    long_col = '"long"'
    pts = f"SELECT sessionid, {double_sql(long_col)} AS lon, {double_sql('lat')} AS lat FROM bid_events"
    return (f"SELECT sessionid, lon, lat, {geohash_sql('lat', 'lon')} AS cell FROM ({pts}) "
            f"WHERE NOT isnan(lon) AND NOT isnan(lat) AND lon BETWEEN 73 AND 135 AND lat BETWEEN 3 AND 54")


def _usable_names_sql(col: str) -> str:
    from adlens.functions.text import not_blank_sql
    return f"list_filter({col}, lambda x: {not_blank_sql('x')})"


EVENT_CELLS_SQL = _located_sql()
CELL_TRAFFIC_SQL = f"SELECT cell, CAST(count(*) AS BIGINT) AS n_events FROM ({EVENT_CELLS_SQL}) GROUP BY cell"
AREA_ENRICHMENT_SQL = f"""
SELECT e.sessionid, e.cell,
  CASE WHEN c.cell IS NOT NULL THEN coalesce({_usable_names_sql('c.areas')}, CAST([] AS VARCHAR[])) END AS areas
FROM ({EVENT_CELLS_SQL}) e LEFT JOIN area_cache c ON c.cell = e.cell
"""
CELLS_TO_RESOLVE_SQL = f"""
SELECT t.cell, t.n_events FROM ({CELL_TRAFFIC_SQL}) t LEFT JOIN area_cache c ON c.cell = t.cell
WHERE coalesce(len({_usable_names_sql('c.areas')}), 0) = 0
"""
AREA_TAG_COUNTS_SQL = f"""
SELECT tag, CAST(sum(n_events) AS BIGINT) AS weight FROM (
  SELECT t.n_events, unnest({_usable_names_sql('c.areas')}) AS tag
  FROM ({CELL_TRAFFIC_SQL}) t JOIN area_cache c ON c.cell = t.cell
) GROUP BY tag
"""


def _refresh_sql() -> str:
    from adlens.sources.geo import RESPONSE_AREAS_ALL_SQL
    best = (f"SELECT cell, arg_min(areas, (long, lat, response_id)) AS areas FROM ({RESPONSE_AREAS_ALL_SQL}) "
            f"WHERE len(areas) > 0 GROUP BY cell")
    return f"""
WITH todo AS (SELECT cell FROM ({CELLS_TO_RESOLVE_SQL})), best AS ({best})
SELECT c.cell, c.areas FROM area_cache c WHERE c.cell NOT IN (SELECT cell FROM todo)
UNION ALL
SELECT t.cell, coalesce(b.areas, CAST([] AS VARCHAR[])) FROM todo t LEFT JOIN best b ON b.cell = t.cell
"""


AREA_CACHE_REFRESH_SQL = _refresh_sql()
