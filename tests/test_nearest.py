"""Nearest business areas, with places made up for the test."""

import math
import random

import pytest

from adlens.operators import nearest
from adlens.plans import queries as q
from tests.compare import assert_same_rows


def _metres(p, a):
    """By the angle between two vectors, another formula than the library's."""
    (x1, y1, z1), (x2, y2, z2) = [(math.cos(math.radians(lat)) * math.cos(math.radians(lon)), math.cos(math.radians(lat)) * math.sin(math.radians(lon)),
                                   math.sin(math.radians(lat))) for lon, lat in (p, a)]
    cross = math.hypot(y1 * z2 - z1 * y2, z1 * x2 - x1 * z2, x1 * y2 - y1 * x2)
    return math.atan2(cross, x1 * x2 + y1 * y2 + z1 * z2) * nearest.EARTH_METRES


@pytest.mark.parametrize("few", [4, 256])
def test_nearest_of_crowded_and_far_places(spark, few):
    draw = random.Random(5)
    crowd = [(116.4 + draw.gauss(0, 0.01), 39.9 + draw.gauss(0, 0.01)) for _ in range(300)]
    areas = crowd + [(draw.uniform(-180, 180), draw.uniform(-90, 90)) for _ in range(60)] + [(180.0, 10.0), (0.0, 90.0)]
    places = [(draw.gauss(116.4, 0.02), draw.gauss(39.9, 0.02)) for _ in range(80)] + crowd[:5]
    places += [(draw.uniform(-180, 180), draw.uniform(-90, 90)) for _ in range(80)] + [(-179.99, 10.0), (77.0, 89.9)]
    named = spark.createDataFrame([(*a, f"a{i}") for i, a in enumerate(areas)], "lon double, lat double, area string")
    found = nearest.nearest_places(spark.createDataFrame(places * 2, "lon double, lat double"), named, few).collect()
    assert len(found) == len(places)
    for r in found:
        own = (r["lon"], r["lat"])
        assert r["metres"] == pytest.approx(min(_metres(own, a) for a in areas), abs=1e-3)
        assert r["metres"] == pytest.approx(_metres(own, areas[int(r["area"][1:])]), abs=1e-3)


def test_equally_near_areas_and_no_areas(spark):
    places = spark.createDataFrame([(100.01, 30.0)], "lon double, lat double")
    areas = spark.createDataFrame([(100.02, 30.0, "b"), (100.0, 30.0, "c"), (100.01, 31.0, "a")], "lon double, lat double, area string")
    assert [r["area"] for r in nearest.nearest_places(places, areas).collect()] == ["b"]
    assert nearest.nearest_places(places, areas.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert assert_same_rows(q.nearest_business_area(spark, base), base, nearest.NEAREST_BUSINESS_AREA_SQL)
