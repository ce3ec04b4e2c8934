import pytest
from pyspark.sql import functions as F

from adlens.functions.times import text_time
from adlens.operators import identity, profile_feed
from adlens.operators.apps import app_dictionary
from adlens.plans import queries as q
from adlens.sources.tables import read_events, read_table
from tests.helpers import catalog, empty_cache, make_events, words

FIRST, SECOND = "2026-11-01 10:00:00", "2026-11-02 09:30:00"


def _lookups(spark):
    return app_dictionary(catalog(spark, [])), words(spark, []), empty_cache(spark)


def _rows(df):
    return sorted((str(r["day"]), r["component"], r["tag"], r["weight"]) for r in df.collect() if r["tag"].startswith("K"))


def test_two_people_become_one(spark, scratch):
    """On the second day an event shows IDs of two people of the first day."""
    first = make_events(spark, [
        {"requestdate": FIRST, "imei": "b", "keywords": "sports"}, {"requestdate": FIRST, "mac": "a", "keywords": "sports|travel"},
        {"requestdate": "soon", "imei": "z", "keywords": "cooking"}, {"requestdate": FIRST, "keywords": "nobody"}])
    second = make_events(spark, [{"requestdate": SECOND, "imei": "b", "mac": "a", "idfa": "c", "keywords": "travel"}])
    table = f"{scratch}/profiles"
    found = _rows(profile_feed.take_in_events(first, *_lookups(spark), table))
    assert found == [("2026-11-01", "IM: b", "Ksports", 1), ("2026-11-01", "MC: a", "Ksports", 1), ("2026-11-01", "MC: a", "Ktravel", 1),
                     ("None", "IM: z", "Kcooking", 1)]
    change = [("2026-11-02", "ID: c", "Ksports", 2), ("2026-11-02", "ID: c", "Ktravel", 2), ("2026-11-02", "IM: b", "Ksports", None),
              ("2026-11-02", "MC: a", "Ksports", None), ("2026-11-02", "MC: a", "Ktravel", None)]
    for _ in range(2):  # taking in a day again changes nothing
        assert sorted(_rows(profile_feed.take_in_events(second, *_lookups(spark), table)), key=str) == sorted(change, key=str)
        stored = profile_feed.profile_table(spark, table).where("tag like 'K%'").collect()
        assert sorted(map(tuple, stored)) == [("ID: c", "Ksports", 2), ("ID: c", "Ktravel", 2), ("IM: z", "Kcooking", 1)]
    assert profile_feed.profile_table(spark, table, "2026-11-01").where("tag like 'K%'").count() == 4
    with pytest.raises(ValueError, match="2026-10-31"):
        profile_feed.take_in_events(make_events(spark, [{"requestdate": "2026-10-31 00:00:00", "imei": "b"}]), *_lookups(spark), table)


def test_a_day_that_failed_is_taken_in_again(spark, scratch, monkeypatch):
    events = make_events(spark, [{"requestdate": FIRST, "imei": "b", "keywords": "sports"}, {"requestdate": SECOND, "imei": "b", "mac": "a", "keywords": "sports"}])
    store = profile_feed._store

    def fails(rows, table, part, day):
        if (part, day) == ("changes", "2026-11-02"):
            raise OSError("made up for the test")
        store(rows, table, part, day)

    monkeypatch.setattr(profile_feed, "_store", fails)
    with pytest.raises(OSError):
        profile_feed.take_in_events(events, *_lookups(spark), scratch)
    monkeypatch.setattr(profile_feed, "_store", store)
    assert profile_feed.taken_days(spark, scratch) == ["2026-11-01"]
    profile_feed.take_in_events(events, *_lookups(spark), scratch)
    assert [tuple(r) for r in profile_feed.profile_table(spark, scratch).where("tag like 'K%'").collect()] == [("IM: b", "Ksports", 2)]


def test_stored_profiles_are_not_shuffled(spark, scratch, monkeypatch):
    """A day's few labels go to the profiles of all days before, not the other way round."""
    events = make_events(spark, [{"requestdate": FIRST, "imei": "b", "keywords": "sports"}, {"requestdate": SECOND, "imei": "b", "mac": "a", "keywords": "sports"}])
    store, plans = profile_feed._store, {}

    def planned(rows, table, part, day):
        plans[part, day] = rows._jdf.queryExecution().executedPlan().toString()
        store(rows, table, part, day)

    monkeypatch.setattr(profile_feed, "_store", planned)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        profile_feed.take_in_events(events, *_lookups(spark), scratch)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = plans["profiles", "2026-11-02"]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def test_no_events(spark, scratch):
    assert profile_feed.take_in_events(make_events(spark, []), *_lookups(spark), scratch).count() == 0
    assert profile_feed.profile_table(spark, scratch).count() == 0


def test_each_day_equals_profiles_of_all_events_so_far(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    events, lookups = read_events(spark, base), (app_dictionary(read_table(spark, base, "app_catalog_lines")),
                                                 read_table(spark, base, "stop_words"), read_table(spark, base, "area_cache"))
    changes = q.profile_change_feed(spark, base, scratch).collect()
    day = text_time("requestdate").cast("date")
    days = sorted({r["day"] for r in changes} - {None})
    for until in [days[0], days[len(days) // 2], days[-1]]:
        full = {(r["component"], r["tag"]): r["weight"] for r in identity.unified_profiles(events.where(day.isNull() | (day <= F.lit(until))), *lookups).collect()}
        stored = {(r["component"], r["tag"]): r["weight"] for r in profile_feed.profile_table(spark, scratch, str(until)).collect()}
        applied = {}
        for r in sorted(changes, key=lambda r: str(r["day"] or "")):
            if r["day"] is None or r["day"] <= until:
                applied[r["component"], r["tag"]] = r["weight"]
        assert stored == full == {k: w for k, w in applied.items() if w is not None}
