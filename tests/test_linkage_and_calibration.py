"""Record matching and risk calibration on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from areawatch.operators import calibration, linkage

INCIDENT = "id string, date timestamp_ntz, primary_type string, latitude double, longitude double, note string"
CASE = "case_number string, date string, updated_on string, primary_type string, latitude string, longitude string, block string"


def incidents(n: int, rng: random.Random) -> list[tuple]:
    """A third of all incidents lie on one corner."""
    start, types = dt.datetime(2023, 1, 1), ["THEFT", "BATTERY", "ROBBERY", None]
    places = [(41.9, -87.6)] * (n // 3) + [(rng.uniform(41.7, 42), rng.uniform(-87.8, -87.5)) for _ in range(n - n // 3)]
    return [(str(k), start + dt.timedelta(minutes=rng.randrange(300_000)), rng.choice(types), *p, "x") for k, p in enumerate(places)]


def case(key: str, date: dt.datetime, kind: str | None, lat: float, lon: float, updated: str = "01/01/2024 01:00:00 AM") -> tuple:
    return key, f"{date:%m/%d/%Y %I:%M:%S %p}", updated, kind, f"{lat:.3f}", f"{lon:.3f}", None


def test_copies_are_matched_once(spark):
    rng = random.Random(1)
    feed = incidents(3000, rng)
    feed += [(None, *feed[0][1:]), ("no place", feed[0][1], "THEFT", None, 1.0, "x")]
    cases, want = [], set()
    for k, (key, date, kind, lat, lon, _) in enumerate(feed[:900]):
        late = dt.timedelta(minutes=10 * (k % 10 == 1))
        cases.append(case(f"c{key}", date + late, "OTHER" if k % 10 == 2 else kind, lat, lon))
        want.add((key, f"c{key}"))
    cases += [case(f"own{k}", *i[1:5]) for k, i in enumerate(incidents(900, random.Random(2)))]
    # An earlier version of a case elsewhere, an exact repeat, and rows that cannot be read.
    cases += [case("c5", feed[5][1], "THEFT", 10.0, 10.0, "01/01/2023 01:00:00 AM"), cases[7], ("junk", "no date", None, None, "x", None, None)]
    found = linkage.match_incidents(
        spark.createDataFrame(feed, INCIDENT).repartition(3), spark.createDataFrame(cases, CASE).repartition(3)).collect()
    pairs = {(r.id, r.case_number) for r in found}
    assert len(pairs & want) >= 0.95 * len(want) and len(pairs & want) >= 0.95 * len(found)
    assert len({r.id for r in found}) == len({r.case_number for r in found}) == len(found)
    assert all(0 <= r.probability <= 1 for r in found)


def test_nothing_matches_empty_sources(spark):
    rng = random.Random(3)
    feed, bulk = spark.createDataFrame(incidents(20, rng), INCIDENT), spark.createDataFrame([], CASE)
    assert linkage.match_incidents(feed, bulk).count() == 0


def test_cases_are_not_sent_whole_to_all_workers(spark, capsys):
    """Each case is known in several blocks, so a small table can hide very many rows."""
    cases = linkage.bulk_cases(spark.createDataFrame([case("c", dt.datetime(2023, 1, 1), "THEFT", 41.9, -87.6)], CASE))
    capsys.readouterr()
    linkage.near_pairs(spark.createDataFrame(incidents(20, random.Random(4)), INCIDENT), cases).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def pooled(scores: list[float], labels: list[int]) -> dict[float, float]:
    """Neighbouring groups are joined while they fall."""
    groups = []
    for s in sorted(set(scores)):
        own = [y for t, y in zip(scores, labels) if t == s]
        groups.append([[s], sum(own), len(own)])
        while len(groups) > 1 and groups[-2][1] / groups[-2][2] >= groups[-1][1] / groups[-1][2]:
            last = groups.pop()
            groups[-1] = [a + b for a, b in zip(groups[-1], last)]
    return {s: y / n for some, y, n in groups for s in some}


def test_risks_and_measures_equal_plain_versions(spark):
    rng = random.Random(4)
    scores = [round(rng.random(), 2) for _ in range(600)]
    labels = [int(rng.random() < s * s) for s in scores]
    schema = "probability double, high_risk int"
    train = spark.createDataFrame(list(zip(scores[:400], labels)), schema)
    tests = [*zip(scores[400:], labels[400:]), (0.0, 0), (1.0, 1)]
    rows = calibration.calibrated(spark.createDataFrame(tests, schema), calibration.fit_calibration(train))
    risks = pooled(scores[:400], labels[:400])
    got = rows.collect()
    for r in got:
        below = [s for s in risks if s <= r.probability]
        assert r.calibrated == pytest.approx(risks[max(below) if below else min(risks)], abs=1e-8)
    for name in ("probability", "calibrated"):
        measured = calibration.score_quality(rows, name).first()
        pos, neg = ([r[name] for r in got if r.high_risk == y] for y in (1, 0))
        assert measured.auc == pytest.approx(np.mean([(p > n) + (p == n) / 2 for p in pos for n in neg]))
        assert measured.brier == pytest.approx(np.mean([(r[name] - r.high_risk) ** 2 for r in got])) and measured.test_rows == len(got)
    one_kind = calibration.score_quality(rows.where("high_risk = 1"), "calibrated").first()
    assert one_kind.auc is None and one_kind.brier is not None
    assert calibration.score_quality(rows.limit(0), "calibrated").count() == 0
    unfitted = calibration.calibrated(rows.drop("calibrated"), calibration.fit_calibration(train.limit(0)))
    assert unfitted.where("calibrated is not null").count() == 0
