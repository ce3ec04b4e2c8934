from pyspark.sql import functions as F

from adlens.functions.ids import all_user_ids, primary_user_id
from adlens.operators import apps, places, tags
from adlens.operators.identity import id_list_tag_totals
from tests.helpers import catalog, empty_cache, make_events, words

# App catalog: a renamed app (the later line wins) and a short line.
CATALOG = ["x\tOld\tx\tx\ta1", "x\tMaps\tx\tx\ta1", "x\tShort"]

# An event made up for the test; its device IDs are not real identifiers.
EVENT = dict(imei="1", mac="m", adspacetype=3, adspacetypename="banner", adplatformproviderid=7,
             appname="", appid="a1", client=9, networkmannerid=3, ispid=9,
             keywords="ab|car|stop|car|ninechars", provincename="P", cityname="")


def test_dictionary_last_line_wins(spark):
    d = apps.app_dictionary(catalog(spark, CATALOG)).collect()
    assert [(r["appid"], r["appname"]) for r in d] == [("a1", "Maps")]


def test_stop_word_set_is_exact(spark):
    got = sorted(r["word"] for r in apps.stop_word_set(words(spark, ["the", "THE", "The ", "the", ""])).collect())
    assert got == ["", "THE", "The ", "the"]


def _event_tags(spark, rows):
    return tags.event_tags(make_events(spark, rows), apps.app_dictionary(catalog(spark, CATALOG)),
                           words(spark, ["stop"]))


def test_event_tags_fixture(spark):
    out = _event_tags(spark, [EVENT]).first()
    got = [(t["tag"], t["weight"]) for t in out["tags"]]
    assert got == [("LC03", 1), ("LNbanner", 1), ("CN7", 1), ("APPMaps", 1), ("其他", 3), ("Wifi", 4),
                   ("其他", 4), ("Kcar", 1), ("Kcar", 1), ("ZPP", 1), ("ZC", 1)]


def test_event_tags_without_inline_stop_list(spark):
    """The shuffle path for stop lists too large to inline gives the same tags."""
    events = make_events(spark, [EVENT, dict(EVENT, keywords="stop|xyz|stop|abcd")])
    d = apps.app_dictionary(catalog(spark, CATALOG))
    fast = tags.event_tags(events, d, words(spark, ["stop"])).collect()
    slow = tags.event_tags(events, d, words(spark, ["stop"]), inline_stop_bytes=0).collect()
    assert sorted(map(repr, fast)) == sorted(map(repr, slow))


def test_event_tag_variations(spark):
    rows = [dict(EVENT, adspacetype=123), dict(EVENT, adspacetype=0), dict(EVENT, appid="zz"),
            dict(EVENT, appname=" ", appid=""), dict(EVENT, imei="", mac="", keywords=None)]
    out = {r["sessionid"]: [t["tag"] for t in r["tags"]] for r in _event_tags(spark, rows).collect()}
    assert out["s0"][0] == "LC123"
    assert not any(t.startswith("LC") for t in out["s1"]) and "LNbanner" in out["s1"]
    assert "APPzz" in out["s2"]
    assert not any(t.startswith("APP") for t in out["s3"])
    assert "s4" not in out          # no device ID at all


def test_user_keys(spark):
    rows = [EVENT, dict(EVENT, imei=" "), dict(EVENT, imei="", mac="", idfa="\t")]
    got = make_events(spark, rows).select(primary_user_id().alias("p"), all_user_ids().alias("a")).collect()
    assert (got[0]["p"], got[0]["a"]) == ("IM: 1", ["IM: 1", "MC: m"])
    assert (got[1]["p"], got[1]["a"]) == ("MA: m", ["MC: m"])
    assert (got[2]["p"], got[2]["a"]) == (None, [])


def test_id_list_totals_fixture(spark):
    events = make_events(spark, [EVENT])
    out = id_list_tag_totals(events, apps.app_dictionary(catalog(spark, CATALOG)), words(spark, ["stop"]),
                             empty_cache(spark))
    got = {r["tag"]: r["weight"] for r in out.collect()}
    assert got == {"LC03": 1, "LNbanner": 1, "APPMaps": 1, "其他": 7, "Wifi": 4, "Kcar": 2, "ZPP": 1, "ZC": 1}


def _odd_profile_inputs(spark):
    """Repeated events and cells, NULL texts and an app that only the catalog names."""
    here = dict(EVENT, long="116.4", lat="39.9")
    events = make_events(spark, [here, here, dict(here, appid=None, keywords=None, provincename=None),
                                 dict(here, appname="Maps"), dict(here, imei="", mac="")])
    cell = places.event_cells(events).first()["cell"]
    cache = spark.createDataFrame([(cell, ["Park", " ", None]), (cell, ["Park"]), (None, ["Lake"])],
                                  "cell string, areas array<string>")
    return events, F.col("imei"), apps.app_dictionary(catalog(spark, CATALOG)), words(spark, ["stop", "stop", None]), cache


def test_profile_tags_are_shuffled_once(spark):
    plan = tags.profile_tag_rows(*_odd_profile_inputs(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(key#") == 1


def test_profile_tags_with_lookups_too_large_to_broadcast(spark, monkeypatch):
    inputs = _odd_profile_inputs(spark)
    small = sorted(map(tuple, tags.profile_tag_rows(*inputs).collect()))
    monkeypatch.setattr("adlens.session.bounded_broadcast", lambda df: (df, False))
    assert sorted(map(tuple, tags.profile_tag_rows(*inputs).collect())) == small
    assert {("1", "Park", 8), ("1", "APPMaps", 3), ("1", "Kcar", 6), ("1", "ZP", 1)} <= set(small)


def test_tag_counts_conserve_rows(spark, sf001):
    events = spark.read.parquet(f"{sf001}/bid_events.parquet")
    n = events.count()
    assert tags.channel_tag_counts(events).agg(F.sum("weight")).first()[0] == n
    region = tags.region_tag_counts(events)
    assert region.where(F.col("tag").startswith("ZP")).agg(F.sum("weight")).first()[0] == n


def test_custom_tagging(spark):
    events = make_events(spark, [EVENT])
    rows = tags.custom_tagging(events, ["region", tags.channel_tags]).collect()
    assert [(r["tag"], r["weight"]) for r in rows] == [("ZPP", 1), ("ZC", 1), ("CN7", 1)]
