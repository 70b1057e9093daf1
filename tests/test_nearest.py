"""Nearest neighbours against all pairs, on made-up places: crowded, lone, at one point, across the date line."""

import math
import random

import pytest

from petrofold.operators.nearest import EARTH_RADIUS_KM, nearest_neighbours


def _km(a, b):
    at = [(math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p)) for p, q in ((math.radians(x), math.radians(y)) for x, y in (a, b))]
    return 2 * EARTH_RADIUS_KM * math.atan2(math.dist(*at), math.hypot(*(x + y for x, y in zip(*at))))


def _made_up():
    r = random.Random(7)
    places = [(42 + r.gauss(0, 0.01), -77 + r.gauss(0, 0.01)) for _ in range(150)]
    places += [(r.uniform(-90, 90), r.uniform(-180, 180)) for _ in range(60)]
    places += [(10.0, 20.0)] * 5 + [(10.0, 20.000000001), (0.0, 180.0), (0.0, -180.0), (90.0, 5.0), (90.0, 70.0), (-60.0, 179.9999), (-60.0, -179.9999)]
    r.shuffle(places)
    return [(f"w{i:03}", *p) for i, p in enumerate(places)]


def test_same_as_all_pairs(spark):
    rows = _made_up()
    found = {r.well: r for r in nearest_neighbours(spark.createDataFrame(rows, "well string, lat double, lon double"), "well").collect()}
    assert len(found) == len(rows)
    for well, *place in rows:
        others = [(_km(place, p), w) for w, *p in rows if w != well]
        least = min(others)[0]
        assert found[well].distance_km == pytest.approx(least, abs=1e-9)
        assert found[well].nearest == min(w for km, w in others if km <= least + 1e-6)


def test_few_points(spark):
    points = lambda rows: spark.createDataFrame(rows, "well string, lat double, lon double")
    assert nearest_neighbours(points([]), "well").collect() == []
    assert [tuple(r) for r in nearest_neighbours(points([("a", 1.0, 2.0)]), "well").collect()] == [("a", 1.0, 2.0, None, None)]
    two = nearest_neighbours(points([("a", 0.0, 0.0), ("b", 0.0, 180.0)]), "well").collect()
    assert sorted((r.well, r.nearest) for r in two) == [("a", "b"), ("b", "a")]
    assert two[0].distance_km == pytest.approx(math.pi * EARTH_RADIUS_KM)
