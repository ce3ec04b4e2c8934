"""Audience tags.

A tagger turns an event row into an ordered list of ``(tag, weight)``
structs.  Taggers are plain functions returning Spark Columns, so any set of
them can be concatenated (``tag_array``) or exploded into rows
(``tag_rows``) inside generated code.

Built-in taggers, weight 1 unless stated:

* ad slot - ``LC`` + slot type with at least two digits (when > 0), then
  ``LN`` + slot name when it is not blank;
* channel - ``CN`` + platform provider id;
* app - ``APP`` + the resolved app name (needs column ``app``);
* device - operating system from ``client`` (Android 1, ios 2, other 3),
  network (2G 1, 3G 2, Wifi 4, 4G 3, others none), carrier (1, 2, 3 by
  carrier, other 4);
* keywords - ``K`` + each ``|``-separated piece of 3..8 UTF-16 units that is
  not a stop word, in order, repeats kept;
* region - ``ZP`` + province and ``ZC`` + city, even when empty.

NULL numbers read 0 and NULL text reads ''.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import not_blank, utf16_length
from adlens.operators.apps import resolve_app, stop_word_set
from adlens.session import estimated_bytes

TAG_TYPE = "array<struct<tag:string,weight:int>>"
Tagger = Callable[[], Column]

KEYWORD_MIN, KEYWORD_MAX = 3, 8

# Device tags: (code, tag, weight) per input column; the fallback tag applies
# to every other value, and None means no tag.
OS_TAGS = [(1, "Android", 1), (2, "ios", 2)]
OS_FALLBACK = ("其他", 3)
NETWORK_TAGS = [(1, "2G", 1), (2, "3G", 2), (3, "Wifi", 4), (4, "4G", 3)]
NETWORK_FALLBACK = None
CARRIER_TAGS = [(1, "移动", 1), (2, "联通", 2), (3, "电信", 3)]
CARRIER_FALLBACK = ("其他", 4)


def tag(text: Column, weight=1) -> Column:
    """One ``(tag, weight)`` struct."""
    w = weight if isinstance(weight, Column) else F.lit(weight)
    return F.struct(text.alias("tag"), w.cast("int").alias("weight"))


def _num(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def _text(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def _empty() -> Column:
    return F.array().cast(TAG_TYPE)


def ad_slot_tags() -> Column:
    """``LC`` + slot type (two digits at least, when > 0), then ``LN`` + slot name when not blank."""
    kind = _num("adspacetype")
    name = _text("adspacetypename")
    lc = F.when(kind > 0, tag(F.concat(F.lit("LC"), F.format_string("%02d", kind))))
    ln = F.when(not_blank(name), tag(F.concat(F.lit("LN"), name)))
    return F.array_compact(F.array(lc, ln))


def channel_tags() -> Column:
    """``CN`` + platform provider id."""
    return F.array(tag(F.concat(F.lit("CN"), _num("adplatformproviderid").cast("string"))))


def app_tags() -> Column:
    """``APP`` + the resolved app name; none when the event has no app."""
    app = F.col("app")
    return F.when(app.isNotNull(), F.array(tag(F.concat(F.lit("APP"), app)))).otherwise(_empty())


def _coded(code: Column, table, fallback) -> Column:
    expr = None
    for value, text, weight in table:
        t = tag(F.lit(text), weight)
        expr = F.when(code == value, t) if expr is None else expr.when(code == value, t)
    if fallback is not None:
        return expr.otherwise(tag(F.lit(fallback[0]), fallback[1]))
    return expr


def device_tags() -> Column:
    """Weighted operating-system, network and carrier tags."""
    return F.array_compact(F.array(
        _coded(_num("client"), OS_TAGS, OS_FALLBACK),
        _coded(_num("networkmannerid"), NETWORK_TAGS, NETWORK_FALLBACK),
        _coded(_num("ispid"), CARRIER_TAGS, CARRIER_FALLBACK),
    ))


def keyword_pieces() -> Column:
    """Pieces of the keyword list with an admissible length, in order."""
    pieces = F.split(_text("keywords"), r"\|", -1)
    return F.filter(pieces, lambda w: utf16_length(w).between(KEYWORD_MIN, KEYWORD_MAX))


def keyword_tags(stops: Column | None = None) -> Column:
    """``K`` tags; ``stops`` is an array column of stop words to leave out."""
    pieces = keyword_pieces()
    if stops is not None:
        pieces = F.filter(pieces, lambda w: ~F.array_contains(stops, w))
    return F.transform(pieces, lambda w: tag(F.concat(F.lit("K"), w)))


def region_tags() -> Column:
    """``ZP`` + province and ``ZC`` + city, even when empty."""
    return F.array(tag(F.concat(F.lit("ZP"), _text("provincename"))),
                   tag(F.concat(F.lit("ZC"), _text("cityname"))))


def tag_array(taggers: list[Tagger]) -> Column:
    """Concatenate the tag lists of ``taggers`` in order."""
    return F.concat(*[t() for t in taggers]) if len(taggers) > 1 else taggers[0]()


def tag_rows(events: DataFrame, taggers: list[Tagger], keep: list[str]) -> DataFrame:
    """One row per tag made by ``taggers``: ``keep`` columns, tag, weight."""
    return events.select(*keep, F.inline(tag_array(taggers)))


def tag_counts(events: DataFrame, taggers: list[Tagger]) -> DataFrame:
    """Total weight per tag text over all events (partial sums map-side)."""
    return tag_rows(events, taggers, []).groupBy("tag").agg(F.sum("weight").alias("weight"))


# --- per-event tag lists -----------------------------------------------------

# Largest stop list inlined into each task as one array value.
INLINE_STOP_BYTES = 64 * 1024 * 1024
INLINE_STOP_ROWS = 5_000  # a list this long is still searched quickly per keyword


def event_tags(events: DataFrame, dictionary: DataFrame, stop_words: DataFrame,
               keep: tuple[str, ...] = ("sessionid",),
               inline_stop_bytes: int = INLINE_STOP_BYTES) -> DataFrame:
    """Tag lists of identifiable events (some device-ID column is not '').

    The stop list, once its size is checked, travels as one array value
    (a scalar subquery computed once), so keyword filtering is a per-row
    expression with no shuffle.  A stop list above the bound is applied with
    a shuffle anti-join on exploded keywords instead.
    """
    from adlens.functions.ids import has_device_id

    tagged = resolve_app(events.where(has_device_id()), dictionary)
    words = stop_word_set(stop_words)
    n, size = estimated_bytes(words)
    if n <= INLINE_STOP_ROWS and size <= inline_stop_bytes:
        stops = words.agg(F.collect_list("word")).scalar()
        tagged = tagged.withColumn("_stops", stops)
        tags = F.concat(ad_slot_tags(), channel_tags(), app_tags(), device_tags(),
                        keyword_tags(F.col("_stops")), region_tags())
        return tagged.select(*keep, tags.alias("tags"))
    return _event_tags_joined(tagged, words, list(keep))


def _event_tags_joined(tagged: DataFrame, words: DataFrame, keep: list[str]) -> DataFrame:
    """Large stop lists: explode keywords, anti-join, regroup per event.

    Events get a row id and are checkpointed so both branches see the same
    ids; keyword lists are regrouped by id (groups are one event's keywords).
    """
    from adlens.session import checkpoint_root

    checkpoint_root(tagged.sparkSession)
    head = F.concat(ad_slot_tags(), channel_tags(), app_tags(), device_tags())
    base = tagged.select(
        F.monotonically_increasing_id().alias("_row"), *keep,
        head.alias("_head"), region_tags().alias("_tail"), keyword_pieces().alias("_pieces"),
    ).checkpoint()
    pieces = base.select("_row", F.posexplode("_pieces").alias("_pos", "word"))
    kept = pieces.join(words, "word", "left_anti")
    lists = kept.groupBy("_row").agg(
        F.array_sort(F.collect_list(F.struct("_pos", "word"))).alias("_kw"))
    joined = base.join(lists, "_row", "left")
    kw = F.transform(F.coalesce(F.col("_kw"), F.array().cast("array<struct<_pos:int,word:string>>")),
                     lambda s: tag(F.concat(F.lit("K"), s["word"])))
    return joined.select(*keep, F.concat("_head", kw, "_tail").alias("tags"))


# --- aggregated tag rows for profiles ---------------------------------------

def _profile_candidates(cell_col: Column) -> Column:
    """Per-row candidates ``(kind, a, b, weight)``: finished tags, app inputs,
    keyword pieces and the map cell, to be summed before any lookup."""
    def cand(kind: str, a: Column, b: Column | None = None, w=1) -> Column:
        return F.struct(F.lit(kind).alias("kind"), a.alias("a"),
                        (b if b is not None else F.lit(None).cast("string")).alias("b"),
                        (w if isinstance(w, Column) else F.lit(w)).cast("int").alias("weight"))

    fixed = F.transform(F.concat(ad_slot_tags(), device_tags(), region_tags()),
                        lambda t: cand("tag", t["tag"], None, t["weight"]))
    app = F.when(not_blank("appname") | not_blank("appid"),
                 F.array(cand("app", F.col("appname"), F.col("appid"))))
    kws = F.transform(keyword_pieces(), lambda w: cand("kw", w))
    cell = F.when(cell_col.isNotNull(), F.array(cand("cell", cell_col)))
    empty = F.array().cast("array<struct<kind:string,a:string,b:string,weight:int>>")
    return F.concat(fixed, F.coalesce(app, empty), kws, F.coalesce(cell, empty))


def profile_tag_rows(events: DataFrame, key: Column, dictionary: DataFrame,
                     stop_words: DataFrame, cache: DataFrame) -> DataFrame:
    """``(key, tag, weight)`` summed: event tags without the channel tag,
    plus one tag per usable cached business-area name of the event's cell.

    One scan makes candidates that pass three left joins (app names, stop
    words, area cache) whose conditions include the candidate kind, so they
    stay on one stream instead of splitting it.  Broadcast lookups leave them
    where they are, and the sum by (key, tag) is their only shuffle.  A lookup
    too large for that shuffles them too; they are then summed before it.
    """
    from adlens.functions.geohash import in_service_box, with_cell
    from adlens.functions.parse import parse_double
    from adlens.operators.places import usable_names
    from adlens.session import bounded_broadcast

    inputs = ["adspacetype", "adspacetypename", "client", "networkmannerid", "ispid",
              "provincename", "cityname", "appname", "appid", "keywords"]
    pts = events.select(key.alias("key"), *inputs, parse_double("long").alias("_lon"),
                        parse_double("lat").alias("_lat"))
    celled = with_cell(pts, "_lat", "_lon", "_box_cell")
    cands = celled.select("key", F.inline(_profile_candidates(
        F.when(in_service_box("_lon", "_lat"), F.col("_box_cell")))))

    names, few_names = bounded_broadcast(dictionary.select(F.col("appid").alias("_d_appid"),
                                                   F.col("appname").alias("_d_name")))
    stops, few_stops = bounded_broadcast(stop_word_set(stop_words).select(F.col("word").alias("_stop")))
    cells, few_cells = bounded_broadcast(cache.select(F.col("cell").alias("_c_cell"), F.col("areas").alias("_c_areas")))
    if not (few_names and few_stops and few_cells):
        cands = cands.groupBy("key", "kind", "a", "b").agg(F.sum("weight").alias("weight"))
    kind = F.col("kind")
    j = cands.join(names, (kind == "app") & (F.col("b") == F.col("_d_appid")), "left")
    j = j.join(stops, (kind == "kw") & (F.col("a") == F.col("_stop")), "left")
    j = j.join(cells, (kind == "cell") & (F.col("a") == F.col("_c_cell")), "left")

    app = F.when(not_blank("a"), F.col("a")).otherwise(F.coalesce(F.col("_d_name"), F.col("b")))
    no_tags = F.array().cast("array<string>")
    tags_of = (
        F.when(kind == "tag", F.array(F.col("a")))
        .when(kind == "app", F.array(F.concat(F.lit("APP"), app)))
        .when(kind == "kw", F.when(F.col("_stop").isNull(), F.array(F.concat(F.lit("K"), F.col("a"))))
              .otherwise(no_tags))
        .otherwise(F.coalesce(usable_names(F.col("_c_areas")), no_tags))
    )
    rows = j.select("key", F.explode(tags_of).alias("tag"), "weight")
    return rows.groupBy("key", "tag").agg(F.sum("weight").alias("weight"))


# --- tag counts over all events ---------------------------------------------

def ad_slot_tag_counts(events: DataFrame) -> DataFrame:
    """Ad-slot tag weights over all events."""
    return tag_counts(events, [ad_slot_tags])


def channel_tag_counts(events: DataFrame) -> DataFrame:
    """Channel tag weights over all events."""
    return tag_counts(events, [channel_tags])


def device_tag_counts(events: DataFrame) -> DataFrame:
    """Device tag weights over all events, summed by tag text."""
    return tag_counts(events, [device_tags])


def region_tag_counts(events: DataFrame) -> DataFrame:
    """Province and city tag weights over all events."""
    return tag_counts(events, [region_tags])


def app_tag_counts(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Events are summed per (appname, appid) before the dictionary lookup."""
    pairs = (events.where(not_blank("appname") | not_blank("appid"))
             .groupBy("appname", "appid").agg(F.count(F.lit(1)).alias("n")))
    resolved = resolve_app(pairs, dictionary)
    return (resolved.groupBy(F.concat(F.lit("APP"), F.col("app")).alias("tag"))
            .agg(F.sum("n").alias("weight")))


def keyword_tag_counts(events: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Pieces are counted first; stop words are removed from the counts."""
    from adlens.session import bounded_broadcast

    counts = (events.select(F.explode(keyword_pieces()).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("weight")))
    side, _ = bounded_broadcast(stop_word_set(stop_words))
    kept = counts.join(side, "word", "left_anti")
    return kept.select(F.concat(F.lit("K"), F.col("word")).alias("tag"), "weight")


def top_keyword_tags(events: DataFrame, stop_words: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` heaviest keyword tags, ties by tag, ranked 1..n."""
    from pyspark.sql import Window

    top = keyword_tag_counts(events, stop_words).orderBy(F.desc("weight"), F.asc("tag")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("weight"), F.asc("tag")))
    return top.select("tag", "weight", rank.cast("int").alias("rank"))


TAGGERS: dict[str, Tagger] = {
    "ad_slot": ad_slot_tags,
    "channel": channel_tags,
    "app": app_tags,
    "device": device_tags,
    "keywords": keyword_tags,
    "region": region_tags,
}


def custom_tagging(events: DataFrame, taggers: list[Tagger] | list[str],
                   keep: tuple[str, ...] = ("sessionid",)) -> DataFrame:
    """Apply a caller-chosen set of taggers; one output row per tag.

    Taggers are given by name (see ``TAGGERS``) or as functions returning a
    Column of ``array<struct<tag,weight>>``.  The ``app`` tagger needs a
    resolved ``app`` column (see ``adlens.operators.apps.resolve_app``).
    """
    chosen = [TAGGERS[t] if isinstance(t, str) else t for t in taggers]
    return tag_rows(events, chosen, list(keep))


# --- the same tags as SQL (views bid_events, app_catalog_lines, stop_words) --

def _sql_tags() -> dict[str, str]:
    from adlens.functions.text import not_blank_sql

    def lst(items: str) -> str:
        return f"CAST([{items}] AS STRUCT(tag VARCHAR, weight INTEGER)[])"

    def st(text: str, w) -> str:
        return f"{{'tag': {text}, 'weight': CAST({w} AS INTEGER)}}"

    def coded(col: str, table, fallback) -> str:
        whens = " ".join(f"WHEN {v} THEN {lst(st(repr(t), w))}" for v, t, w in table)
        other = lst(st(repr(fallback[0]), fallback[1])) if fallback else lst("")
        return f"CASE coalesce({col}, 0) {whens} ELSE {other} END"

    slot = "coalesce(adspacetype, 0)"
    ad_slot = (
        f"list_concat(CASE WHEN {slot} > 0 THEN {lst(st(f'printf(\'LC%02d\', {slot})', 1))} "
        f"ELSE {lst('')} END, CASE WHEN {not_blank_sql('adspacetypename')} "
        f"THEN {lst(st('\'LN\' || adspacetypename', 1))} ELSE {lst('')} END)"
    )
    channel = lst(st("'CN' || CAST(coalesce(adplatformproviderid, 0) AS VARCHAR)", 1))
    app = f"CASE WHEN app IS NOT NULL THEN {lst(st('\'APP\' || app', 1))} ELSE {lst('')} END"
    device = (f"list_concat({coded('client', OS_TAGS, OS_FALLBACK)}, "
              f"{coded('networkmannerid', NETWORK_TAGS, NETWORK_FALLBACK)}, "
              f"{coded('ispid', CARRIER_TAGS, CARRIER_FALLBACK)})")
    u16 = "(length(w) + length(regexp_replace(w, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))"
    pieces = f"list_filter(string_split(coalesce(keywords, ''), '|'), lambda w: {u16} BETWEEN 3 AND 8)"
    keywords = (f"list_transform(list_filter({pieces}, lambda w: NOT list_contains(_stops, w)), "
                f"lambda w: {st('\'K\' || w', 1)})")
    region = lst(st("'ZP' || coalesce(provincename, '')", 1) + ", " + st("'ZC' || coalesce(cityname, '')", 1))
    return {"ad_slot": ad_slot, "channel": channel, "app": app, "device": device,
            "keywords": keywords, "region": region, "pieces": pieces}


_T = _sql_tags()
_STOPS_SCALAR_SQL = "(SELECT coalesce(list(DISTINCT word), []) FROM stop_words WHERE word IS NOT NULL)"


def with_stops_sql(source: str) -> str:
    """``source`` plus the stop list as one array column ``_stops``."""
    return f"(SELECT *, {_STOPS_SCALAR_SQL} AS _stops FROM ({source}))"


def _resolved_sql() -> str:
    from adlens.operators.apps import RESOLVED_APP_SQL
    return RESOLVED_APP_SQL


def tag_array_sql(parts: list[str]) -> str:
    """SQL text of the concatenated tag lists named in ``parts``."""
    if len(parts) == 1:
        return _T[parts[0]]
    return "list_concat(" + ", ".join(_T[p] for p in parts) + ")"


def tag_counts_sql(parts: list[str]) -> str:
    """SQL text summing the tags named in ``parts`` over all events."""
    return (f"SELECT t.tag AS tag, CAST(sum(t.weight) AS BIGINT) AS weight FROM "
            f"(SELECT unnest({tag_array_sql(parts)}) AS t FROM {with_stops_sql(_resolved_sql())}) "
            f"GROUP BY t.tag")


def event_tags_sql(source: str | None = None, keep: str = "sessionid") -> str:
    """SQL text of per-event tag lists over ``source`` (events with a resolved ``app``)."""
    from adlens.functions.ids import has_device_id_sql
    src = source or _resolved_sql()
    return (f"SELECT {keep}, {tag_array_sql(['ad_slot', 'channel', 'app', 'device', 'keywords', 'region'])} "
            f"AS tags FROM {with_stops_sql(src)} WHERE {has_device_id_sql()}")


EVENT_TAGS_SQL = event_tags_sql()
AD_SLOT_TAG_COUNTS_SQL = tag_counts_sql(["ad_slot"])
CHANNEL_TAG_COUNTS_SQL = tag_counts_sql(["channel"])
APP_TAG_COUNTS_SQL = tag_counts_sql(["app"])
DEVICE_TAG_COUNTS_SQL = tag_counts_sql(["device"])
KEYWORD_TAG_COUNTS_SQL = tag_counts_sql(["keywords"])
REGION_TAG_COUNTS_SQL = tag_counts_sql(["region"])
TOP_KEYWORD_TAGS_SQL = f"""
SELECT tag, weight, CAST(row_number() OVER (ORDER BY weight DESC, tag ASC) AS INTEGER) AS rank
FROM ({KEYWORD_TAG_COUNTS_SQL}) ORDER BY weight DESC, tag ASC LIMIT 100
"""
