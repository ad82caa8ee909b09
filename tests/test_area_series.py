"""Trend breaks, forecasts and clusters against plain loops, on counts made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from conftest import data_dir

from areawatch.operators import area_series, clusters, panel
from areawatch.plans import jobs


def month(k: int) -> dt.date:
    return dt.date(2020 + k // 12, k % 12 + 1, 1)


def monthly(spark, series: dict[int, list[int]]):
    """Months without incidents have no row, as in stored metrics."""
    rows = [(a, month(k), n) for a, counts in series.items() for k, n in enumerate(counts) if n]
    return spark.createDataFrame(rows, "community_area int, month_start date, incident_count long")


def plain_segments(counts: list[int]) -> list[tuple[int, int]]:
    """Every way to cut the series is tried."""
    n, ways = len(counts), []
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
        parts = list(zip((0, *cuts), (*cuts, n)))
        cost = 2 * math.log(n) * len(cuts)
        for a, b in parts:
            if total := sum(counts[a:b]):
                cost -= 2 * total * math.log(total / (b - a))
        ways.append((round(cost, 7), len(cuts), cuts, parts))
    return min(ways)[3]


def test_best_cuts_are_found(spark):
    rng = random.Random(2)
    series = {k: [rng.choice([0, 1, 2, 9]) if k % 2 else (3 if i < 5 else 12) for i in range(11)] for k in range(1, 9)}
    series |= {9: [5] * 11, 10: [0] * 10 + [1], 11: [1] + [0] * 10, 12: [7, 0, 0, 0, 0, 7, 0, 0, 0, 0, 7]}
    found = {}
    for r in area_series.trend_breaks(monthly(spark, series)).collect():
        found.setdefault(r.community_area, []).append(r)
    for area, counts in series.items():
        rows, before = sorted(found[area], key=lambda r: r.segment_start), None
        assert [(r.segment_start, r.segment_end) for r in rows] == [(month(a), month(b - 1)) for a, b in plain_segments(counts)]
        for r, (a, b) in zip(rows, plain_segments(counts)):
            mean = sum(counts[a:b]) / (b - a)
            assert (r.months, round(r.mean_count, 9)) == (b - a, round(mean, 9))
            assert r.change is None if before is None else abs(r.change - (mean - before)) < 1e-9
            before = mean


def plain_forecast(counts: list[int]) -> list[tuple]:
    def run(a: float, b: float):
        level = sum(counts[:12]) / 12
        season = [y - level for y in counts[:12]]
        states, squares = [(level, season[:])], 0.0
        for t in range(12, len(counts)):
            e = counts[t] - level - season[t % 12]
            level, season[t % 12], squares = level + a * e, season[t % 12] + b * e, squares + e * e
            states.append((level, season[:]))
        return round(squares, 7), a, b, states

    *_, states = min((run(a / 10, b / 10) for a in range(10) for b in range(10)), key=lambda r: r[:3])
    rows = []
    for h in range(1, 13):
        made = [max(0.0, s[0] + s[1][(11 + k + h) % 12]) for k, s in enumerate(states)]
        errors = [(m - counts[11 + k + h]) ** 2 for k, m in enumerate(made) if 11 + k + h < len(counts)]
        error = math.sqrt(sum(errors) / len(errors))
        rows.append((h, month(len(counts) - 1 + h), made[-1], error, max(0.0, made[-1] - 1.96 * error), made[-1] + 1.96 * error))
    return rows


def test_forecasts_equal_a_plain_version(spark):
    rng = random.Random(6)
    series = {k: [rng.randint(1, 3 * k + 3) + 5 * (i % 12 == 6) + i // 9 for i in range(40)] for k in range(1, 6)}
    series[6] = [0] * 39 + [1]
    got = {}
    for r in area_series.area_forecast(monthly(spark, series)).orderBy("horizon").collect():
        got.setdefault(r.community_area, []).append(tuple(r[1:]))
    for area, counts in series.items():
        for have, want in zip(got[area], plain_forecast(counts), strict=True):
            assert have[:2] == want[:2] and have[2:] == pytest.approx(want[2:], abs=1e-6)
    short = {1: [3] * 23}
    assert area_series.area_forecast(monthly(spark, short)).count() == 0
    assert area_series.area_forecast(monthly(spark, {})).count() == area_series.trend_breaks(monthly(spark, {})).count() == 0


def test_clusters_equal_all_possible_draws(spark):
    counts = {1: 5, 2: 9, 3: 1, 4: 9, 5: 0, 6: 4, 7: 30, 8: 2}
    pairs = [(1, 2), (1, 4), (2, 4), (3, 5), (6, 7), (6, 8), (6, 5)]
    near = {a: [b for p in pairs if a in p for b in p if b != a] for a in counts}
    totals = spark.createDataFrame(list(counts.items()), "community_area int, incident_count long")
    both = spark.createDataFrame([*pairs, *((b, a) for a, b in pairs), (1, 99), (99, 1)], "community_area int, neighbour int")
    mean, variance = np.mean(list(counts.values())), np.var(list(counts.values()))
    for r in clusters.area_clusters(totals, both).collect():
        around = [counts[b] for b in near[r.community_area]]
        assert r.neighbours == len(around)
        draws = list(itertools.combinations([n for a, n in counts.items() if a != r.community_area], len(around)))
        assert r.neighbour_mean == pytest.approx(np.mean(around))
        assert r.local_i == pytest.approx((r.incident_count - mean) * (np.mean(around) - mean) / variance)
        assert r.p_value == pytest.approx(np.mean([sum(d) >= sum(around) for d in draws]), abs=0.015)
    alone = clusters.area_clusters(totals.where("community_area = 1"), both).first()
    assert tuple(alone) == (1, 5, 0, None, None, None)


def test_stored_areas_have_breaks_forecasts_and_neighbours(spark):
    folder = data_dir("sf0.01")
    areas = {r.community_area for r in jobs.area_totals(spark, folder).collect()}
    assert {r.community_area for r in jobs.area_trend_breaks(spark, folder).collect()} == areas
    assert {(r.community_area, r.horizon) for r in jobs.area_forecast(spark, folder).collect()} == {(a, h) for a in areas for h in range(1, 13)}
    with_boundary = {r.community_area for r in jobs.area_totals_with_boundaries(spark, folder).collect()}
    found = jobs.area_clusters(spark, folder).collect()
    assert {r.community_area for r in found} == with_boundary and all(r.neighbours > 0 for r in found)


def test_months_take_the_edition_in_force(spark):
    dates = {k: dt.date(*d) for k, d in enumerate([(2020, 3, 1), (2020, 5, 15), (2021, 1, 1)], 1)}
    editions = spark.createDataFrame(
        [(a, dates[k], 10.0 * k + a) for k in dates for a in (1, 2, 3) if (k, a) != (2, 3)] + [(1, dates[3], 99.0)],
        "community_area int, effective_from date, hardship_index double")
    got = panel.join_indicators_in_force(monthly(spark, {1: [1] * 14, 3: [2] * 14, 4: [1]}), editions)
    want = []
    for a, k in [(a, k) for a in (1, 3) for k in range(14)] + [(4, 0)]:
        edition = max((e for e, d in dates.items() if d <= month(k)), default=None)
        values = [None] if edition is None or (edition, a) == (2, 3) else [10.0 * edition + a] + [99.0] * ((edition, a) == (3, 1))
        want += [(a, month(k), 1 if a != 3 else 2, dates.get(edition), v) for v in values]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    fewer = panel.join_indicators_in_force(monthly(spark, {1: [1] * 14}), editions.where("effective_from < '2021-01-01'"))
    later = got.where("community_area = 1 and month_start < '2021-01-01'")
    assert sorted(map(tuple, fewer.where("month_start < '2021-01-01'").collect()), key=repr) == sorted(map(tuple, later.collect()), key=repr)
