"""Chances of winning, with bids made up for the test."""

import math

import pytest

from adlens.operators import bids
from adlens.plans import queries as q
from tests.compare import assert_same_rows
from tests.helpers import make_events


def test_lost_bids_count_up_to_their_price(spark):
    def bid(won, price, kind=1, **more):
        return dict(iseffective=1, isbilling=1, isbid=1, iswin=int(won), adspacetype=kind, **{"winprice" if won else "bidprice": price}) | more

    rows = [bid(True, 10.0), bid(False, 10.0), bid(False, 15.0), bid(True, 20.0), bid(True, 20.0), bid(False, 5.0),
            bid(True, 7.0, None), bid(True, 9.0, 0), bid(False, 30.0, 0), bid(True, 0.0), bid(True, math.nan), bid(True, math.inf), bid(False, None),
            bid(True, 10.0, isbid=0), bid(True, 10.0, iseffective=None)]
    found = {(r["adspacetype"], r["price"]): (r["bids"], r["wins"], r["chance"]) for r in bids.win_chance_by_price(make_events(spark, rows)).collect()}
    assert found == {(1, 10.0): (5, 1, pytest.approx(0.2)), (1, 20.0): (2, 2, 1.0),
                     (0, 7.0): (3, 1, pytest.approx(1 / 3)), (0, 9.0): (2, 1, pytest.approx(2 / 3))}
    assert bids.win_chance_by_price(make_events(spark, [])).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert assert_same_rows(q.win_chance_by_price(spark, base), base, bids.WIN_CHANCE_BY_PRICE_SQL)
