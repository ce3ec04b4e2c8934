"""Deliberate rules that differ between the report, tag and lookup paths."""

from adlens.functions.ids import all_user_ids, primary_user_id
from adlens.operators import apps, places, reports, tags
from tests.helpers import catalog, make_events, words


def test_network_codes_differ_between_report_and_tags(spark):
    rows = [dict(networkmannername="未知", networkmannerid=4), dict(networkmannername="未知", networkmannerid=5),
            dict(networkmannername="未知", networkmannerid=3), dict(networkmannername="WIFI", networkmannerid=3)]
    events = make_events(spark, rows)
    report = {r["network"] for r in reports.network_funnel(events).collect()}
    assert report == {"其他", "4G", "wifi", "WIFI"}
    tagged = [[t["tag"] for t in r[0]] for r in events.select(tags.device_tags()).collect()]
    assert "4G" in tagged[0] and not any(t in ("4G", "2G", "3G", "Wifi") for t in tagged[1])
    assert "Wifi" in tagged[2]


def test_shared_other_label_adds_weights(spark):
    events = make_events(spark, [dict(client=0, ispid=0, networkmannerid=0)])
    got = {r["tag"]: r["weight"] for r in tags.device_tag_counts(events).collect()}
    assert got == {"其他": 7}


def test_whitespace_only_ids(spark):
    # identifiers made up for the test: blank-looking values only
    events = make_events(spark, [dict(imei=" "), dict(mac="\t", idfa="　"), dict()])
    keys = events.select(primary_user_id().alias("p"), all_user_ids().alias("a")).collect()
    assert [(k["p"], k["a"]) for k in keys] == [(None, []), (None, []), (None, [])]
    tagged = tags.event_tags(events, apps.app_dictionary(catalog(spark, [])), words(spark, []))
    assert sorted(r["sessionid"] for r in tagged.collect()) == ["s0", "s1"]


def test_os_report_reads_device_type_unless_asked(spark):
    events = make_events(spark, [dict(devicetype=1, client=2)])
    assert reports.os_funnel(events).first()["os"] == "Android"
    assert reports.os_funnel(events, "client").first()["os"] == "ios"


def test_refresh_takes_smallest_point_with_areas(spark):
    # geocoder answers made up for the test, all for points in one cell
    body = '{{"status":"1","regeocode":{{"addressComponent":{{"businessAreas":[{areas}]}}}}}}'
    rows = [
        (3, 116.3100031, 39.991957, body.format(areas='{"name":"Third"}')),
        (2, 116.3100030, 39.991957, body.format(areas='{"name":"Second"}')),
        (1, 116.3100029, 39.991957, body.format(areas="")),
    ]
    responses = spark.createDataFrame(rows, "response_id long, long double, lat double, body string")
    events = make_events(spark, [dict(long="116.31", lat="39.991957")])
    cell = places.event_cells(events).first()["cell"]
    assert {r["cell"] for r in places.response_areas(responses).collect()} == {cell}
    cache = spark.createDataFrame([(cell, [" ", None]), ("zzzzzzzz", None)], "cell string, areas array<string>")
    fresh = {r["cell"]: r["areas"] for r in places.area_cache_refresh(events, cache, responses).collect()}
    assert fresh == {cell: ["Second"], "zzzzzzzz": None}


def test_dictionary_name_may_be_empty(spark):
    events = make_events(spark, [dict(appname="", appid="a9"), dict(appname="", appid="zz")])
    d = apps.app_dictionary(catalog(spark, ["x\t\tx\tx\ta9"]))
    got = {r["sessionid"]: r["app"] for r in apps.app_name_resolution(events, d).collect()}
    assert got == {"s0": "", "s1": "zz"}
    counts = {r["tag"]: r["weight"] for r in tags.app_tag_counts(events, d).collect()}
    assert counts == {"APP": 1, "APPzz": 1}
