import pytest
from pyspark.sql import functions as F
from adlens.operators import places
from tests.helpers import make_events

# Geocoder answers made up for the test: a good one, a failed one, one with
# odd items, and a truncated document.
BODIES = [
    '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"North"},[],{"name":"Lake"}]},'
    '"pois":[{"businessarea":"North","type":"food;cafe"},{"businessarea":"North","type":"food;food"}]}}',
    '{"status":"0"}',
    '{"status":1,"regeocode":{"addressComponent":{"businessAreas":[]},'
    '"pois":[{"businessarea":[],"type":"shop;"},3,{"type":"food"}]}}',
    '{bad',
]


@pytest.fixture()
def responses(spark):
    rows = [(i + 1, 116.310003, 39.991957, b) for i, b in enumerate(BODIES)]
    return spark.createDataFrame(rows, "response_id long, long double, lat double, body string")


def test_box_and_parsing(spark):
    rows = [dict(long=" 116.31 ", lat="39.99"), dict(long="NaN", lat="39"), dict(long="abc", lat="39"),
            dict(long="135", lat="54"), dict(long="135.0001", lat="54"), dict(long=None, lat=None)]
    got = [r["sessionid"] for r in places.event_cells(make_events(spark, rows)).collect()]
    assert sorted(got) == ["s0", "s3"]


def test_cache_lookup_and_refresh(spark, sf001):
    events = spark.read.parquet(f"{sf001}/bid_events.parquet")
    cache = spark.read.parquet(f"{sf001}/area_cache.parquet")
    resp = spark.read.parquet(f"{sf001}/geo_responses.parquet")
    fresh = places.area_cache_refresh(events, cache, resp)
    again = places.area_cache_refresh(events, fresh, resp)
    assert fresh.exceptAll(again).count() == 0 and again.exceptAll(fresh).count() == 0
    keys = fresh.groupBy("cell").count().where("count > 1").count()
    assert keys == 0
    good = cache.where(places.has_usable_name(F.col("areas"))).select("cell", "areas")
    assert good.exceptAll(fresh).count() == 0
    todo = places.cells_to_resolve(events, cache)
    assert fresh.join(todo, "cell").count() == todo.count()
