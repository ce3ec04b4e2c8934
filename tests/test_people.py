"""Reports on people, with rows made up for the tests."""

import math

from adlens.functions.ids import all_user_ids, list_digest
from adlens.operators import people
from adlens.operators.apps import app_dictionary
from tests.helpers import catalog, empty_cache, make_events, words

SEEN = dict(requestmode=2, iseffective=1)
CLICKED = dict(requestmode=3, iseffective=1)


def _strangers(n=60):
    """Devices that share only a placeholder IMEI."""
    return [dict(imei="0", mac=f"m{i:02d}") for i in range(n)]


def test_people_do_not_merge_over_placeholders(spark):
    rows = [r | SEEN | dict(adorderid=5) for r in _strangers()]
    rows += [dict(mac="m00", idfa="x", adorderid=5, **SEEN), dict(idfa="x", adorderid=None, **SEEN),
             dict(imei="0", adorderid=5, **SEEN), dict(mac="m01", adorderid=5, requestmode=2)]
    out = sorted(map(tuple, people.order_reach_frequency(make_events(spark, rows)).collect()))
    assert out == [(0, 1, 1), (5, 1, 59), (5, 2, 1)]


def test_click_goes_to_the_last_impression(spark):
    def at(second, **more):
        return dict(requestdate=f"2026-11-01 00:00:{second:02d}", advertisersid=1) | more

    rows = [at(1, sessionid="a", imei="p", **SEEN), at(5, sessionid="c", imei="p", mac="q", **SEEN),
            at(5, sessionid="b", mac="q", **SEEN), at(5, sessionid="b", mac="q", **SEEN),
            at(7, sessionid="z", mac="q", **SEEN) | dict(advertisersid=2),
            at(5, sessionid="k1", imei="p", **CLICKED), at(9, sessionid="k2", mac="q", **CLICKED),
            at(0, sessionid="k3", mac="q", **CLICKED), at(9, sessionid="k4", **CLICKED),
            at(9, sessionid="k5", mac="q", **CLICKED) | dict(advertisersid=None),
            at(9, sessionid="k6", mac="q", **CLICKED) | dict(requestdate="")]
    out = {r[0]: (r[1], r[2]) for r in people.click_attribution(make_events(spark, rows)).collect()}
    assert out == {"k1": ("b", 0), "k2": ("b", 4)} | {k: (None, None) for k in ("k3", "k4", "k5", "k6")}


def test_lookalikes(spark):
    args = (app_dictionary(catalog(spark, [])), words(spark, []), empty_cache(spark))
    rows = [dict(imei="1", keywords="carsale", **CLICKED), dict(imei="2", keywords="carsale"),
            dict(imei="3", keywords="garden"), dict(imei="3", keywords="garden")]
    events = make_events(spark, rows)
    out = {r[0]: r[1] for r in people.lookalike_people(events, *args).collect()}
    assert set(out) == {"IM: 2", "IM: 3"} and math.isclose(out["IM: 2"], 1) and 0 < out["IM: 3"] < 1
    twice = {r[0]: r[1] for r in people.lookalike_people(events.unionAll(events), *args).collect()}
    assert all(math.isclose(out[k], twice[k]) for k in out)
    assert people.lookalike_people(events.where("requestmode = 0"), *args).count() == 0


def test_id_lists_have_short_keys(spark):
    """Every tag row is shuffled with the key of its list."""
    events = make_events(spark, [dict(imei="1", mac="2"), dict(imei="1"), dict()])
    keys = [r[0] for r in events.select(list_digest(all_user_ids())).collect()]
    assert [k and len(k) for k in keys] == [32, 32, None] and keys[0] != keys[1]
