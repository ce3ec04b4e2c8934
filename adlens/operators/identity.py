"""Identity resolution: device IDs that co-occur in events are one user.

Every event contributes its ID list (``all_user_ids``).  The identity graph
has a star of edges from the list's first ID to each ID.  Connected
components are found with alternating *large-star* and *small-star* rounds
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014):
each round is two aggregations and two joins over the edge table, the number
of rounds grows with the logarithm of the component size rather than with
its diameter, and no node's neighbour list is ever gathered in one place —
minima are computed by aggregation, so a placeholder ID linked to millions
of devices costs partial aggregates, not one giant task.  Each round's edges
are checkpointed (one pass that computes and saves them) to the session's
checkpoint folder, so lineage stays short and a lost executor re-reads the
last round instead of recomputing all.

Components are labelled by their smallest ID (code-point order).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.ids import all_user_ids, list_digest
from adlens.session import bounded_broadcast, checkpoint_root, join_back

MAX_ROUNDS = 64

# Hashes of busy IDs that are broadcast: as much as Spark broadcasts by itself.
BUSY_BYTES = 10 * 1024 * 1024


def with_user_ids(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus the event's prefixed device-ID list ``user_ids``."""
    return events.select(*(keep or []), all_user_ids().alias("user_ids"))


def edge_counts(events: DataFrame) -> DataFrame:
    """``(src, dst, n)``: star edges from each list's first ID to each of its
    IDs, with the number of events making the edge.  The self edge's ``n`` is
    the number of events whose list starts with that ID."""
    ids = with_user_ids(events).where(F.size("user_ids") > 0)
    pairs = ids.select(F.get("user_ids", 0).alias("src"), F.explode("user_ids").alias("dst"))
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def identity_graph_edges(events: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)``: first ID of each list to every ID, itself included."""
    return edge_counts(events).select("src", "dst")


def _large_star(e: DataFrame) -> DataFrame:
    """Each node's larger neighbours are re-attached to the smallest node of
    its closed neighbourhood."""
    sym = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = sym.groupBy("u").agg(F.min("v").alias("m"))
    low = low.select("u", F.least("u", "m").alias("m"))
    out = sym.where(F.col("v") > F.col("u")).transform(join_back, low, "u").select(
        F.col("v").alias("u"), F.col("m").alias("v"))
    # Duplicates are harmless here: the small-star step that always follows
    # aggregates by node and deduplicates its own output.
    return out


def _small_star(e: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are re-attached to the smallest
    of them (edges are stored larger-first, so ``v`` lists are the smaller
    neighbours)."""
    low = e.groupBy("u").agg(F.min("v").alias("m"))
    moved = join_back(e, low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    both = moved.unionByName(own).where(F.col("a") != F.col("b"))
    return both.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every node has at most one (smaller) parent and no parent
    has a parent: then each star is one component rooted at its minimum."""
    roles = e.select(F.col("u").alias("n"), F.lit(1).alias("child"), F.lit(0).alias("parent")) \
        .unionByName(e.select(F.col("v").alias("n"), F.lit(0).alias("child"), F.lit(1).alias("parent")))
    per = roles.groupBy("n").agg(F.sum("child").alias("c"), F.max("parent").alias("p"))
    bad = per.where((F.col("c") > 1) | ((F.col("c") == 1) & (F.col("p") == 1)))
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame, vertices: DataFrame | None = None,
                         src: str = "src", dst: str = "dst",
                         max_rounds: int = MAX_ROUNDS, reuse: bool = False) -> DataFrame:
    """``(id, component)`` for every vertex; component = smallest ID.

    ``vertices`` adds isolated IDs (they become their own component), as do
    self edges.  The input is read once: its canonical edges are checkpointed
    and every later step, the final labelling included, starts from there.
    With ``reuse`` the labelling is checkpointed too, for callers that read
    it more than once.
    Raises when the rounds do not converge within ``max_rounds``.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v"))
    if vertices is not None:
        pairs = pairs.unionByName(vertices.select(F.col("id").alias("u"), F.col("id").alias("v")))
    prepared = pairs.where(F.col("u").isNotNull() & F.col("v").isNotNull()).distinct().checkpoint()
    e = _small_star(_large_star(prepared.where(F.col("u") != F.col("v")))).checkpoint()
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        e = _small_star(_large_star(e)).checkpoint()
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labelled = e.select(F.col("u").alias("id"), F.col("v").alias("component"))
    everyone = prepared.select(F.col("u").alias("id")).unionByName(prepared.select(F.col("v").alias("id")))
    alone = everyone.distinct().join(labelled, "id", "left_anti").select("id", F.col("id").alias("component"))
    result = labelled.unionByName(alone)
    return result.checkpoint() if reuse else result


def linking_edges(events: DataFrame, keep: list | None = None) -> DataFrame:
    """Edges that connect every ID of an event to the event's smallest ID.

    They link exactly the same sets as the first-ID star, but each event's
    star is already rooted at a local minimum, which gives components fewer
    edges to carry.  Self edges keep single-ID events as vertices.  ``keep``
    names columns of the event that its edges carry.
    """
    ids = events.select(F.struct(*(keep or [F.lit(0)])).alias("kept"), all_user_ids().alias("user_ids")).where(F.size("user_ids") > 0)
    edges = ids.select("kept", F.array_min("user_ids").alias("src"), F.explode("user_ids").alias("dst"))
    return edges.select(*(["kept.*"] if keep else []), "src", "dst")


def device_components(events: DataFrame) -> DataFrame:
    """Every ID with the smallest ID of its connected set."""
    return connected_components(linking_edges(events))


def component_members(events: DataFrame) -> DataFrame:
    """Per component: sorted distinct member IDs and the number of events.

    One scan of the events gives the edge table with per-edge event counts;
    events are counted through their first ID (all IDs of an event share a
    component).  The member list is the one per-component collection the
    report asks for; its size is the component's size.
    """
    counted = edge_counts(events).checkpoint()
    comps = connected_components(counted, reuse=True)
    firsts = counted.where(F.col("src") == F.col("dst")).select(F.col("src").alias("id"), "n")
    counts = firsts.join(comps, "id").groupBy("component").agg(F.sum("n").alias("n_events"))
    members = comps.groupBy("component").agg(F.array_sort(F.collect_list("id")).alias("members"))
    return members.join(counts, "component", "left").select(
        "component", "members", F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"))


def component_member_rows(events: DataFrame) -> DataFrame:
    """``(component, member, n_events)``: one row per ID, so a component that a
    placeholder ID has merged is spread over tasks."""
    counted = edge_counts(events).checkpoint()
    comps = connected_components(counted, reuse=True)
    firsts = counted.where(F.col("src") == F.col("dst")).select(F.col("src").alias("id"), "n")
    counts = firsts.join(comps, "id").groupBy("component").agg(F.sum("n").alias("n_events"))
    return join_back(comps, counts, "component").select("component", F.col("id").alias("member"), "n_events")


def overloaded_ids(events: DataFrame, min_linked: int = 50) -> DataFrame:
    """IDs sharing rows with at least ``min_linked`` distinct other IDs.

    Events with the same IDs are counted once, with their number.  An ID has
    at most as many partners as its lists have other places, so IDs below
    ``min_linked`` places go before any pair is formed.  Places are summed by
    the hash of the ID, which can only let more IDs pass.  The hashes that
    pass are few; up to ``BUSY_BYTES`` they go to the lists, which then need
    no shuffle.  Pairs stay inside one list (at most 15 IDs) and are counted
    by aggregation: a placeholder ID with millions of partners never becomes
    one list.
    """
    checkpoint_root(events.sparkSession)
    lists = with_user_ids(events).where(F.size("user_ids") > 0) \
        .groupBy(F.array_sort(F.array_distinct("user_ids")).alias("l")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    holders = lists.select(F.explode("l").alias("id"), "l", "n").withColumn("hash", F.xxhash64("id"))
    busy = holders.groupBy("hash").agg(F.sum(F.size("l") - 1).alias("places")) \
        .where(F.col("places") >= min_linked).select("hash").checkpoint()
    busy, _ = bounded_broadcast(busy, BUSY_BYTES)
    pairs = join_back(holders, busy, "hash").select("id", "n", F.explode("l").alias("other")) \
        .groupBy("id", "other").agg(F.sum("n").alias("n"))
    # Every list pairs its IDs with themselves too, which counts the rows of each.
    itself = F.col("id") == F.col("other")
    per_id = pairs.groupBy("id").agg(F.sum(F.when(itself, F.col("n"))).alias("n_rows"), F.count_if(~itself).alias("n_linked"))
    return per_id.where(F.col("n_linked") >= max(min_linked, 1))


def _list_key(ids: Column) -> Column:
    """Half of a list's digest.  Its 16 bytes tell a trillion lists apart: the
    chance that any two of them share a key is below 1e-14."""
    return F.substring(list_digest(ids), 1, 16)


def id_list_tag_totals(events: DataFrame, dictionary: DataFrame, stop_words: DataFrame,
                       cache: DataFrame) -> DataFrame:
    """Tag weights per exact ID list (equal lists only; overlaps stay apart).

    Sums are keyed by half of the list's digest, which every tag row carries
    through the shuffles; the lists themselves join the result."""
    from adlens.operators.tags import profile_tag_rows

    ids = all_user_ids()
    identified = events.where(F.size(ids) > 0)
    rows = profile_tag_rows(identified, _list_key(ids), dictionary, stop_words, cache)
    lists = identified.select(ids.alias("user_ids")).groupBy(_list_key(F.col("user_ids")).alias("key")) \
        .agg(F.first("user_ids").alias("user_ids"))
    # Summed rows are one for each tag of a list, however many events share it.
    return join_back(rows, lists, "key", hot=False).select("user_ids", "tag", "weight")


def unified_profiles(events: DataFrame, dictionary: DataFrame, stop_words: DataFrame,
                     cache: DataFrame) -> DataFrame:
    """Tag weights per identity component.

    Tags are summed per first ID before meeting the component labels, so the
    label join sees one row per (first ID, tag), whatever the event volume.
    """
    from adlens.operators.tags import profile_tag_rows

    ids = all_user_ids()
    identified = events.where(F.size(ids) > 0)
    per_first = profile_tag_rows(identified, F.get(ids, 0), dictionary, stop_words, cache)
    comps = device_components(events)
    joined = per_first.join(comps, per_first["key"] == comps["id"])
    return joined.groupBy("component", "tag").agg(F.sum("weight").alias("weight"))



# --- the same results as SQL (view bid_events; components by recursion) ----

def _ids_sql() -> str:
    from adlens.functions.ids import all_user_ids_sql
    return f"SELECT *, {all_user_ids_sql()} AS user_ids FROM bid_events"


IDENTITY_GRAPH_EDGES_SQL = f"""
SELECT DISTINCT user_ids[1] AS src, unnest(user_ids) AS dst
FROM ({_ids_sql()}) WHERE len(user_ids) > 0
"""

DEVICE_COMPONENTS_SQL = f"""
WITH RECURSIVE edges AS ({IDENTITY_GRAPH_EDGES_SQL}),
links AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(id, r) AS (SELECT a, a FROM links UNION SELECT reach.id, links.b FROM reach JOIN links ON reach.r = links.a)
SELECT id, min(r) AS component FROM reach GROUP BY id
"""

COMPONENT_MEMBERS_SQL = f"""
WITH comps AS ({DEVICE_COMPONENTS_SQL}),
firsts AS (SELECT user_ids[1] AS id, count(*) AS n FROM ({_ids_sql()}) WHERE len(user_ids) > 0 GROUP BY 1)
SELECT c.component, list_sort(list(c.id)) AS members, CAST(coalesce(sum(f.n), 0) AS BIGINT) AS n_events
FROM comps c LEFT JOIN firsts f ON f.id = c.id
GROUP BY c.component
"""

OVERLOADED_IDS_SQL = f"""
WITH ids AS (SELECT list_distinct(user_ids) AS u, user_ids FROM ({_ids_sql()}) WHERE len(user_ids) > 0),
singles AS (SELECT unnest(u) AS id, user_ids FROM ids),
rows_per AS (SELECT id, CAST(count(*) AS BIGINT) AS n_rows FROM singles GROUP BY id),
pairs AS (SELECT DISTINCT id, unnest(user_ids) AS other FROM singles),
linked AS (SELECT id, CAST(count(*) AS BIGINT) AS n_linked FROM pairs WHERE id <> other GROUP BY id)
SELECT r.id, r.n_rows, l.n_linked FROM rows_per r JOIN linked l ON r.id = l.id WHERE l.n_linked >= 50
"""


def _profile_rows_sql(key: str) -> str:
    """(key, tag, weight) per tag occurrence: event tags without the channel
    tag plus the usable cached area names of the event's cell."""
    from adlens.functions.geohash import geohash_sql
    from adlens.functions.ids import all_user_ids_sql
    from adlens.functions.parse import double_sql
    from adlens.functions.text import not_blank_sql
    from adlens.operators.apps import RESOLVED_APP_SQL
    from adlens.operators.tags import tag_array_sql, with_stops_sql

    lon, lat = double_sql('"long"'), double_sql("lat")
    base = (f"SELECT *, {all_user_ids_sql()} AS user_ids, {lon} AS _lon, {lat} AS _lat "
            f"FROM ({RESOLVED_APP_SQL})")
    located = (f"SELECT *, CASE WHEN NOT isnan(_lon) AND NOT isnan(_lat) AND _lon BETWEEN 73 AND 135 "
               f"AND _lat BETWEEN 3 AND 54 THEN {geohash_sql('_lat', '_lon')} END AS _cell FROM ({base}) "
               f"WHERE len(user_ids) > 0")
    tags = tag_array_sql(["ad_slot", "app", "device", "keywords", "region"])
    tag_rows = f"SELECT {key} AS key, unnest({tags}, recursive := true) FROM {with_stops_sql(located)}"
    area_rows = (f"SELECT {key} AS key, unnest(list_filter(c.areas, lambda x: {not_blank_sql('x')})) AS tag, 1 AS weight "
                 f"FROM ({located}) l JOIN area_cache c ON c.cell = l._cell")
    return f"SELECT key, tag, weight FROM ({tag_rows}) UNION ALL SELECT key, tag, weight FROM ({area_rows})"


ID_LIST_TAG_TOTALS_SQL = f"""
SELECT key AS user_ids, tag, CAST(sum(weight) AS BIGINT) AS weight
FROM ({_profile_rows_sql('user_ids')}) GROUP BY key, tag
"""

UNIFIED_PROFILES_SQL = f"""
WITH comps AS ({DEVICE_COMPONENTS_SQL}),
per_first AS ({_profile_rows_sql('user_ids[1]')})
SELECT c.component, p.tag, CAST(sum(p.weight) AS BIGINT) AS weight
FROM per_first p JOIN comps c ON c.id = p.key GROUP BY c.component, p.tag
"""


def _id_key_sql() -> tuple[str, str]:
    from adlens.functions.ids import all_user_ids_sql, primary_user_id_sql
    return (f"SELECT sessionid, {primary_user_id_sql()} AS user_id FROM bid_events",
            f"SELECT sessionid, {all_user_ids_sql()} AS user_ids FROM bid_events")


PRIMARY_USER_ID_SQL, ALL_USER_IDS_SQL = _id_key_sql()


def component_attributes(vertices: DataFrame, edges: DataFrame, id_col: str = "id",
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """Group any vertex table by connected component.

    ``vertices`` has an ``id_col`` and attribute columns; ``edges`` has
    ``src`` and ``dst``.  Returns ``(component, members)`` where members is
    the sorted list of each vertex's row as a struct.  IDs are compared as
    text (cast them to zero-padded strings for numeric order).
    """
    ids = vertices.select(F.col(id_col).cast("string").alias("id"))
    e = edges.select(F.col(src).cast("string").alias("src"), F.col(dst).cast("string").alias("dst"))
    comps = connected_components(e, ids).withColumnRenamed("id", "_cid")
    attrs = vertices.withColumn("_vid", F.col(id_col).cast("string"))
    joined = attrs.join(comps, attrs["_vid"] == comps["_cid"]).drop("_vid", "_cid")
    rows = F.struct(*[F.col(c) for c in vertices.columns])
    return joined.groupBy("component").agg(F.array_sort(F.collect_list(rows)).alias("members"))


def _daily_profiles_sql() -> str:
    from adlens.operators.reports import REQUEST_HOUR_SQL
    day = f"(SELECT strftime(max({REQUEST_HOUR_SQL}), '%Y-%m-%d') FROM bid_events)"
    return f"SELECT component, tag, weight, {day} AS day FROM ({UNIFIED_PROFILES_SQL})"


DAILY_PROFILE_WRITE_SQL = _daily_profiles_sql()
