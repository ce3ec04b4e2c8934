"""Reports on people, whichever of their device IDs an event shows.

A person is a connected set of device IDs.  Placeholder values (an all-zero
IMEI) would merge strangers, so IDs linked to many others are taken out of
every event's list first; an event left without IDs belongs to nobody.

Events carry few distinct ID lists compared with their number.  People are
therefore worked out per list (``list_people``), and events meet them through
the digest of their list, after being summed wherever the report allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.ids import all_user_ids, list_digest
from adlens.functions.times import clock_seconds, text_time
from adlens.operators.identity import connected_components, overloaded_ids
from adlens.operators.tags import profile_tag_rows
from adlens.session import bounded_broadcast, checkpoint_root, join_back


def people_ids(events: DataFrame, min_linked: int = 50) -> DataFrame:
    """``(ids, l, component)``: the digest of each ID list, its remaining IDs
    and the person it belongs to, named by the smallest remaining ID.

    ``min_linked`` is the number of partners from which an ID is taken out.
    Lists with no other IDs are absent.
    """
    checkpoint_root(events.sparkSession)
    lists = events.select(all_user_ids().alias("l")).where(F.size("l") > 0) \
        .groupBy(list_digest(F.col("l")).alias("ids")).agg(F.first("l").alias("l"))
    shared, small = bounded_broadcast(overloaded_ids(events, min_linked).select("id").checkpoint())
    single = lists.select("ids", F.explode("l").alias("id"))
    own = single.join(shared, "id", "left_anti") if small else join_back(single, shared, "id", how="left_anti")
    # A list has at most one ID per device-ID column, so these groups stay small.
    own = own.groupBy("ids").agg(F.collect_set("id").alias("l")).select("ids", "l", F.array_min("l").alias("id")) \
        .checkpoint()
    labels = connected_components(own.select(F.col("id").alias("src"), F.explode("l").alias("dst")))
    return own.join(labels, "id").select("ids", "l", "component").checkpoint()


def list_people(events: DataFrame, min_linked: int = 50) -> DataFrame:
    """``(ids, component)``: the digest of each ID list and its person, as in ``people_ids``."""
    return people_ids(events, min_linked).select("ids", "component")


def _with_person(rows: DataFrame, people: DataFrame, how: str = "inner") -> DataFrame:
    """Rows that have the digest ``ids``, with their person in ``component``."""
    side, small = bounded_broadcast(people)
    joined = rows.join(side, "ids", how) if small else join_back(rows, side, "ids", how=how)
    return joined.drop("ids")


def effective(mode: int) -> Column:
    return (F.col("requestmode") == mode) & (F.col("iseffective") == 1)


IMPRESSION, CLICK = 2, 3


def order_reach_frequency(events: DataFrame, min_linked: int = 50) -> DataFrame:
    """Per ad order and frequency: people who saw its ads exactly that often.

    Impressions are summed per ID list before they meet people.  Order 0
    stands for impressions without an order, NULL included.
    """
    seen = events.where(effective(IMPRESSION)) \
        .groupBy(list_digest(all_user_ids()).alias("ids"), F.coalesce("adorderid", F.lit(0)).alias("adorderid")) \
        .agg(F.count(F.lit(1)).alias("n"))
    each = _with_person(seen, list_people(events, min_linked)) \
        .groupBy("adorderid", "component").agg(F.sum("n").alias("frequency"))
    return each.groupBy("adorderid", "frequency").agg(F.count(F.lit(1)).alias("people"))


def attributed_clicks(events: DataFrame, min_linked: int = 50) -> DataFrame:
    """``(sessionid, at, impression, seconds)``: every click, its time in
    seconds of the log's clock, the last impression the same person saw from
    the same advertiser, and the seconds between them.

    Impressions of one second are reduced to the smallest session first.  One
    running window per (person, advertiser) then carries the last impression
    forward; it reads rows in order and keeps none of them in memory.  Clicks
    that can match nothing (no time, person or advertiser) skip the window.
    """
    rows = events.where(effective(IMPRESSION) | effective(CLICK)).select(
        list_digest(all_user_ids()).alias("ids"), "sessionid", "advertisersid",
        clock_seconds(text_time("requestdate")).alias("at"), (F.col("requestmode") == CLICK).alias("click"))
    rows = _with_person(rows, list_people(events, min_linked), "left").checkpoint()
    matchable = F.col("component").isNotNull() & F.col("advertisersid").isNotNull() & F.col("at").isNotNull()
    key = ["component", "advertisersid", "at"]
    seen = rows.where(~F.col("click") & matchable).groupBy(*key).agg(F.min("sessionid").alias("sessionid"))
    both = rows.where(F.col("click") & matchable).unionByName(seen.withColumn("click", F.lit(False)))
    # An impression in the second of the click comes before it.
    running = Window.partitionBy("component", "advertisersid").orderBy("at", "click") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.last(F.when(~F.col("click"), F.struct("sessionid", "at")), ignorenulls=True).over(running)
    matched = both.select("sessionid", "at", "click", last.alias("i")).where("click").select(
        "sessionid", "at", F.col("i.sessionid").alias("impression"), (F.col("at") - F.col("i.at")).alias("seconds"))
    rest = rows.where(F.col("click") & ~matchable).select(
        "sessionid", "at", F.lit(None).cast("string").alias("impression"), F.lit(None).cast("long").alias("seconds"))
    return matched.unionByName(rest)


def click_attribution(events: DataFrame, min_linked: int = 50) -> DataFrame:
    """Every click with its impression, as in ``attributed_clicks``, and the seconds between them."""
    return attributed_clicks(events, min_linked).drop("at")


def lookalike_people(events: DataFrame, dictionary: DataFrame, stop_words: DataFrame, cache: DataFrame,
                     min_linked: int = 50) -> DataFrame:
    """Everyone who never clicked, with the cosine between their tag profile
    and the mean profile of those who did.

    The mean takes each clicking person's profile at length 1.  Without
    clicks by anybody there are no rows.
    """
    people = list_people(events, min_linked)
    ids = all_user_ids()
    tags = profile_tag_rows(events.where(F.size(ids) > 0), list_digest(ids), dictionary, stop_words, cache)
    profiles = _with_person(tags.withColumnRenamed("key", "ids"), people) \
        .groupBy("component", "tag").agg(F.sum("weight").cast("double").alias("w")).checkpoint()
    clicked = events.where(effective(CLICK)).select(list_digest(ids).alias("ids")).distinct()
    seeds = _with_person(clicked, people).distinct().checkpoint()
    seeds, _ = bounded_broadcast(seeds)

    length = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("component")))
    audience = profiles.join(seeds, "component", "left_semi").select("tag", (F.col("w") / length).alias("a")) \
        .groupBy("tag").agg(F.sum("a").alias("a")).checkpoint()
    # Dividing by the number of seeds changes no angle.
    size = audience.agg(F.sqrt(F.sum(F.col("a") * F.col("a")))).scalar()
    side, small = bounded_broadcast(audience)
    others = profiles.join(seeds, "component", "left_anti")
    met = others.join(side, "tag", "left") if small else join_back(others, side, "tag", how="left")
    sums = met.groupBy("component").agg(F.sum(F.col("w") * F.coalesce("a", F.lit(0.0))).alias("dot"),
                                        F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    score = F.col("dot") / (F.col("length") * size)
    return sums.select("component", F.when(score > 1, 1.0).otherwise(score).alias("score")).where("score is not null")


# --- the same results as SQL over a view named bid_events --------------------

def people_sql(rest: str) -> str:
    from adlens.functions.ids import all_user_ids_sql
    from adlens.operators.identity import OVERLOADED_IDS_SQL
    return f"""
WITH RECURSIVE shared AS MATERIALIZED (SELECT list(id) AS ids FROM ({OVERLOADED_IDS_SQL})),
cleaned AS MATERIALIZED (
  SELECT e.*, list_filter({all_user_ids_sql()}, lambda x: NOT coalesce(list_contains(s.ids, x), false)) AS own
  FROM bid_events e, shared s),
edges AS (SELECT DISTINCT own[1] AS src, unnest(own) AS dst FROM cleaned WHERE len(own) > 0),
links AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(id, r) AS (SELECT a, a FROM links UNION SELECT reach.id, links.b FROM reach JOIN links ON reach.r = links.a),
people AS (SELECT id, min(r) AS component FROM reach GROUP BY id),
log AS MATERIALIZED (SELECT c.*, p.component FROM cleaned c LEFT JOIN people p ON p.id = c.own[1])
{rest}
"""


ORDER_REACH_FREQUENCY_SQL = people_sql("""
SELECT adorderid, frequency, count(*) AS people FROM (
  SELECT coalesce(adorderid, 0) AS adorderid, component, count(*) AS frequency FROM log
  WHERE requestmode = 2 AND iseffective = 1 AND component IS NOT NULL GROUP BY 1, 2)
GROUP BY adorderid, frequency
""")


def _click_attribution_sql() -> str:
    from adlens.functions.times import text_time_sql
    rows = ("SELECT row_number() OVER () AS n, sessionid, component, advertisersid, requestmode, "
            f"{text_time_sql('requestdate')} AS t FROM log WHERE iseffective = 1 AND requestmode IN (2, 3)")
    return people_sql(f""", marked AS MATERIALIZED ({rows})
SELECT sessionid, i.sessionid AS impression, CAST(date_diff('second', i.t, t) AS BIGINT) AS seconds FROM (
  SELECT c.n, c.sessionid, c.t, arg_min({{'sessionid': i.sessionid, 't': i.t}}, (-epoch(i.t), i.sessionid)) AS i
  FROM marked c LEFT JOIN marked i ON i.requestmode = 2 AND i.component = c.component
    AND i.advertisersid = c.advertisersid AND i.t <= c.t
  WHERE c.requestmode = 3 GROUP BY c.n, c.sessionid, c.t)
""")


CLICK_ATTRIBUTION_SQL = _click_attribution_sql()
