"""Chances of clicks, with impressions made up for the test."""

import datetime
import math
import random
from collections import defaultdict

import pytest

from adlens.operators import clicks
from adlens.plans import queries as q
from tests.compare import duck_rows
from tests.helpers import make_events

IMPRESSIONS = "clicked boolean, adspacetype int, client int, appid string, provincename string"


def test_mean_chance_is_the_share_clicked(spark):
    rows = [(i % 40 < 3 + 4 * (i % 3) + 6 * (i % 2), i % 3, i % 2 or None, f"app{i % 50 // 10}", f"p{i % 700}") for i in range(4200)]
    shown = spark.createDataFrame(rows, IMPRESSIONS)
    model = clicks.fit_click_model(shown)
    assert {r["trait"] for r in model.collect()} == {None, "adspacetype", "client", "appid"}
    by_value = defaultdict(list)
    for r in clicks.click_chance(shown, model).collect():
        for trait in clicks.TRAITS[:3]:
            by_value[trait, r[trait]].append((r["clicked"], r["score"]))
    assert len(by_value) == 10
    for value, pairs in by_value.items():
        clicked, scores = zip(*pairs)
        assert sum(scores) == pytest.approx(sum(clicked), rel=1e-3), value


def test_few_clicks_no_clicks_and_only_clicks(spark):
    def scores(rows):
        shown = spark.createDataFrame(rows, IMPRESSIONS)
        return [r["score"] for r in clicks.click_chance(shown, clicks.fit_click_model(shown)).collect()]

    assert scores([(i == 0, 1, 1, "a", None) for i in range(4)]) == [pytest.approx(0.25)] * 4
    assert scores([(False, 1, 1, "a", None)]) == [0.0]
    assert scores([(True, 1, 1, "a", None)]) == [1.0]
    assert scores([(True, 1, 1, "a", None)] * 40) == [1.0] * 40
    assert scores([]) == []


def test_clicks_count_on_their_own_day(spark, scratch):
    def event(mode, session, time, **more):
        return dict(requestmode=mode, iseffective=1, sessionid=session, requestdate=time, advertisersid=1, imei="p") | more

    rows = [event(2, "a", "2026-11-01 10:00:00"), event(2, "a", "2026-11-01 10:00:00"), event(3, "k", "2026-11-01 10:00:09"),
            event(2, "b", "2026-11-01 23:59:59"), event(3, "l", "2026-11-02 00:00:01"),
            event(2, "c", "2026-11-02 10:00:00"), event(3, "m", "2026-11-02 10:00:01"), event(2, "d", "2026/11/02")]
    found = sorted(map(tuple, clicks.click_prediction(make_events(spark, rows), f"{scratch}/model").collect()), key=repr)
    first, second = datetime.date(2026, 11, 1), datetime.date(2026, 11, 2)
    share = pytest.approx(2 / 3)
    assert found == [("a", first, True, share), ("a", first, True, share), ("b", first, False, share),
                     ("c", second, True, share), ("d", None, False, share)]
    assert clicks.click_prediction(make_events(spark, []), f"{scratch}/empty").count() == 0


def test_new_impressions_are_foretold_better_than_by_the_mean(spark):
    draw = random.Random(3)

    def shown(n):
        made = [(draw.randrange(4), draw.randrange(1, 3), f"app{min(draw.randrange(400), draw.randrange(400))}", f"p{draw.randrange(30)}") for _ in range(n)]
        return [(draw.random() < 0.01 + 0.03 * slot * client, slot, client, app, province) for slot, client, app, province in made]

    old, new = shown(12000), shown(6000)
    model = clicks.fit_click_model(spark.createDataFrame(old, IMPRESSIONS))
    rows = clicks.click_chance(spark.createDataFrame(new, IMPRESSIONS), model).collect()
    mean = sum(r[0] for r in old) / len(old)

    def loss(chance):
        return -sum(math.log(chance(r) if r["clicked"] else 1 - chance(r)) for r in rows)

    assert loss(lambda r: r["score"]) < 0.97 * loss(lambda r: mean)


def test_every_impression_of_the_log_is_scored(spark, odd):
    rows = q.click_prediction(spark, odd).collect()
    assert len(rows) == duck_rows(odd, "SELECT count(*) FROM bid_events WHERE requestmode = 2 AND iseffective = 1")[1][0][0]
    assert all(0 <= r["score"] <= 1 for r in rows)
