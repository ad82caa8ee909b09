"""Points in boundaries and neighbouring areas against plain ray casting and plain distances; the shapes are made up."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest
from conftest import data_dir

from areawatch.operators import boundaries
from areawatch.plans import jobs

SCHEMA = "doc_id long, fetched_at timestamp, body string"


def star(x: float, y: float, size: float, corners: int, rng: random.Random) -> list[list[float]]:
    ring = []
    for k in range(corners):
        r, a = size * rng.uniform(0.4, 1), 2 * math.pi * k / corners
        ring.append([round(x + r * math.cos(a), 7), round(y + r * math.sin(a), 7)])
    return ring + ring[:1]


def shapes() -> dict[str, list]:
    """Area number -> polygons, each a list of rings: stars with holes, a large square with level edges, two parts, overlaps."""
    rng = random.Random(3)
    found = {str(k): [[star(rng.uniform(-0.1, 0.1), rng.uniform(-0.1, 0.1), 0.04, 40, rng)]] for k in range(1, 8)}
    found["8"] = [[[[0.1, 0.1], [0.2, 0.1], [0.2, 0.2], [0.1, 0.2]], star(0.15, 0.15, 0.03, 12, rng)]]
    found["9"] = [[star(0.15, 0.15, 0.008, 9, rng)], [star(-0.2, -0.2, 0.02, 9, rng)]]
    found["x"] = [[star(0.0, 0.0, 0.3, 9, rng)]]
    return found


def document(spark, shapes: dict[str, list], turn: int = 0, backwards: bool = False):
    def ring(corners: list) -> list:
        if corners[0] == corners[-1] and turn:
            corners = corners[turn:-1] + corners[:turn] + corners[turn : turn + 1]
        return corners[::-1] if backwards else corners

    features = [
        {"properties": {"area_numbe": a}, "geometry": {"type": "MultiPolygon", "coordinates": [[ring(r) for r in p] for p in polygons]}
         if len(polygons) > 1 else {"type": "Polygon", "coordinates": [ring(r) for r in polygons[0]]}}
        for a, polygons in shapes.items()]
    features.append({"properties": {"area_numbe": "77"}, "geometry": None})
    return spark.createDataFrame([(1, dt.datetime(2024, 1, 1), json.dumps({"features": features}))], SCHEMA)


def encloses(ring: list, x: float, y: float) -> bool:
    odd = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            odd = not odd
    return odd


def contains(polygons: list, x: float, y: float) -> bool:
    return any(encloses(p[0], x, y) and not any(encloses(h, x, y) for h in p[1:]) for p in polygons)


@pytest.mark.parametrize("cell", [0.01, 0.07, 0.5])
def test_areas_around_points(spark, cell):
    rng = random.Random(5)
    points = [(round(rng.uniform(-0.25, 0.25), 6), round(rng.uniform(-0.25, 0.25), 6)) for _ in range(3000)]
    rows = spark.createDataFrame(points, "latitude double, longitude double")
    known = {int(a): p for a, p in shapes().items() if a != "x"}
    want = {(y, x): [a for a in sorted(known) if contains(known[a], x, y)] for y, x in points}
    for docs in (document(spark, shapes()), document(spark, shapes(), turn=3, backwards=True)):
        assert {tuple(r[:2]): r.areas for r in boundaries.areas_around(rows, docs, cell).collect()} == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_missing_areas_of_stored_incidents(spark, scale):
    folder = data_dir(scale)
    known = {}
    for r in boundaries.feature_areas(jobs.T.boundary_documents(spark, folder)).collect():
        shape = json.loads(r.geometry)
        known.setdefault(r.community_area, []).extend(shape["coordinates"] if shape["type"] == "MultiPolygon" else [shape["coordinates"]])
    lost = jobs.clean(spark, folder).where("community_area is null and latitude is not null and longitude is not null")
    want = sorted((r.id or "", r.latitude, r.longitude, min((a for a, p in known.items() if contains(p, r.longitude, r.latitude)), default=0))
                  for r in lost.collect())
    got = sorted((r.id or "", *r[1:3], r.located_area or 0) for r in jobs.locate_missing_areas(spark, folder).collect())
    assert got == want and any(r[3] for r in got)


def distance(a: list, b: list) -> float:
    """Between two edges, by many points on both: close enough for shapes that are clearly near or far."""
    def along(e: list) -> list:
        return [(e[0][0] + t / 20 * (e[1][0] - e[0][0]), e[0][1] + t / 20 * (e[1][1] - e[0][1])) for t in range(21)]

    return min(math.dist(p, q) for p in along(a) for q in along(b))


def test_neighbours_overlap_touch_or_come_near(spark):
    def square(x: float, y: float, size: float) -> list:
        return [[[x, y], [x + size, y], [x + size, y + size], [x, y + size]]]

    # 2 touches 1, 3 is 900 m from 1, 4 is 1100 m from 1, 5 lies deep inside 6, 7 crosses 6 without a corner in it.
    metre = 1 / 1000
    areas = {"1": [square(0, 0, 10)], "2": [square(10, 10, 5)], "3": [square(-5.9, 0, 5)], "4": [square(0, -6.1, 5)],
             "5": [square(150, 150, 1)], "6": [square(100, 100, 100)], "7": [[[[90, 120], [210, 120], [210, 121], [90, 121]]]]}
    scaled = {a: [[[[c * metre for c in corner] for corner in ring] for ring in polygon] for polygon in p] for a, p in areas.items()}
    pairs = boundaries.neighbouring_areas(document(spark, scaled), 1000, scale=(1e6, 1e6)).collect()
    one_way = {(1, 2), (1, 3), (5, 6), (6, 7)}
    assert sorted(tuple(r) for r in pairs) == sorted(one_way | {(b, a) for a, b in one_way})


def test_neighbours_of_stars_equal_plain_distances(spark):
    known = {a: p for a, p in shapes().items() if a != "x"}
    scale = (82_800.0, 111_195.0)

    def edges(a: str) -> list:
        rings = [[(x * scale[0], y * scale[1]) for x, y in r] for p in known[a] for r in p]
        return [e for r in rings for e in zip(r, r[1:] + r[:1])]

    def apart(a: str, b: str) -> float:
        inside = any(contains(known[b], *p[0][0]) for p in known[a]) or any(contains(known[a], *p[0][0]) for p in known[b])
        return 0 if inside else min(distance(e, f) for e in edges(a) for f in edges(b))

    found = {tuple(r) for r in boundaries.neighbouring_areas(document(spark, shapes())).collect()}
    for a in known:
        for b in known:
            if a != b and abs((d := apart(a, b)) - 1000) > 100:
                assert ((int(a), int(b)) in found) == (d < 1000)
