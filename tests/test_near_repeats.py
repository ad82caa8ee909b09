"""Near repeats on points made up for the test, and how their pairs are counted."""

from __future__ import annotations

import datetime as dt
import math
import random

from areawatch.operators import near_repeats

POINT = "id string, community_area int, date timestamp_ntz, latitude double, longitude double"


def points() -> list[tuple]:
    """Two busy corners close to each other, and single points around them."""
    rng = random.Random(5)
    places = [(41.9, -87.6)] * 60 + [(41.902, -87.601)] * 30 + [(rng.uniform(41.89, 41.91), rng.uniform(-87.61, -87.59)) for _ in range(200)]
    start = dt.datetime(2023, 1, 1)
    return [(str(k), k % 3 or None, start + dt.timedelta(hours=rng.randrange(2000)), *p) for k, p in enumerate(places)]


def metres(a: tuple, b: tuple) -> float:
    (p, q), (r, s) = (map(math.radians, x[3:5]) for x in (a, b))
    square = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * near_repeats.EARTH_RADIUS_M * math.asin(min(1, math.sqrt(square)))


def equals_all_pairs(spark, rows):
    want = {}
    for a in rows:
        earlier = [b[2] for b in rows if dt.timedelta() < a[2] - b[2] <= dt.timedelta(days=14) and metres(a, b) <= 400]
        if earlier:
            want[a[0]] = (a[1], a[2], len(earlier), max(earlier))
    found = near_repeats.near_repeats(spark.createDataFrame(rows, POINT).repartition(3)).collect()
    assert len(found) == len(want) and {r.id: tuple(r)[1:] for r in found} == want


def test_equal_to_comparing_all_pairs(spark):
    equals_all_pairs(spark, points())


def test_anywhere_on_earth(spark):
    """Around both poles, on the date line and the equator, with longitudes counted either way, and twice the same point."""
    rng = random.Random(7)
    places = [(rng.choice((-1, 1)) * rng.uniform(89.985, 90), rng.uniform(-180, 180)) for _ in range(150)]
    places += [(rng.uniform(-0.01, 0.01), rng.choice((-180, 180)) + rng.uniform(-0.01, 0.01)) for _ in range(150)]
    places += [(rng.uniform(69.99, 70.01), rng.choice((-180, 180)) + rng.uniform(-0.03, 0.03)) for _ in range(100)] + [(0.0, 0.0)] * 5
    start = dt.datetime(1969, 12, 1)
    rows = [(str(k), None, start + dt.timedelta(hours=rng.randrange(1500)), *p) for k, p in enumerate(places)]
    equals_all_pairs(spark, rows + [("again", *rows[3][1:])])


def test_moments_are_known_in_few_cells(spark):
    rng = random.Random(9)
    places = spark.createDataFrame([(rng.uniform(41.6, 42), rng.uniform(-87.9, -87.5)) for _ in range(2000)], "latitude double, longitude double")
    assert near_repeats.with_cells_in_reach(places, 1200, 400).count() < 3 * 2000


def test_pairs_are_counted_where_they_meet(spark, capsys):
    found = near_repeats.near_repeats(spark.createDataFrame(points(), POINT))
    capsys.readouterr()
    found.explain()
    steps = capsys.readouterr().out.splitlines()
    meet = next(k for k, s in enumerate(steps) if "Join [x#" in s)
    sent = max(k for k, s in enumerate(steps[:meet]) if "Exchange" in s)
    assert sum("Aggregate" in s for s in steps[sent:meet]) >= 2
