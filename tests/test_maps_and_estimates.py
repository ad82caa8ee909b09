"""Boundaries against the parsed document, sketches against exact counts, forest scores and the report."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from areawatch.operators import cleaning, summaries
from areawatch.plans import jobs, risk_models
from areawatch.sources import documents


@pytest.fixture(scope="module")
def panel(spark):
    return jobs.stored_panel(spark, data_dir("sf0.01"))


def test_boundaries_equal_the_parsed_document(spark):
    folder = data_dir("sf0.001")
    latest = max(jobs.T.boundary_documents(spark, folder).collect(), key=lambda r: (r.fetched_at, r.doc_id))
    features = json.loads(latest.body)["features"]
    names = ("area_numbe", "area_num_1", "community")
    want = [(k, *(f["properties"].get(n) for n in names), f["geometry"]) for k, f in enumerate(features)]
    got = [(*r[:4], json.loads(r.geometry)) for r in jobs.scan_boundaries(spark, folder).orderBy("pos").collect()]
    assert got == want
    shapes = {int(w[1]): (w[3], w[4]) for w in want if w[1] is not None}
    totals = {r.community_area: r.incident_count for r in jobs.area_totals(spark, folder).collect()}
    matched = {r.community_area: (r.incident_count, r.community, json.loads(r.geometry))
               for r in jobs.area_totals_with_boundaries(spark, folder).collect()}
    assert matched == {a: (n, *shapes[a]) for a, n in totals.items() if a in shapes}


@pytest.mark.parametrize("first, key", [
    ({"area_num": "1", "community": "x"}, "area_num"), ({"area_number": "1"}, "area_number"), ({"name": "x"}, "area_numbe"), (None, "area_numbe")])
def test_boundary_key_comes_from_the_first_feature(spark, first, key):
    """The documents are made up for the test."""
    features = [] if first is None else [{"properties": p, "geometry": None} for p in (first, {"area_numbe": "2"})]
    docs = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), json.dumps({"features": features}))],
                                 "doc_id long, fetched_at timestamp, body string")
    assert documents.boundary_key(docs).first().key == key


def test_key_aliases_rename_areas_and_cases(spark):
    names = {}
    for r in jobs.resolve_key_aliases(spark, data_dir("sf0.001")).orderBy("source", "position").collect():
        names.setdefault(r.source, []).append(r.name)
    assert names["incident_records"] == jobs.records(spark, data_dir("sf0.001")).columns
    assert names["bulk_export_rows"][0] == "id" and "case_number" not in names["bulk_export_rows"]
    assert "community_area" in names["indicator_sheets"] and "community_area_number" not in names["indicator_sheets"]


def test_estimated_ids_are_near_exact_counts(spark):
    for folder in (data_dir("sf0.01"), data_dir("odd")):
        exact = {r[:2]: r.incident_count for r in jobs.monthly_area_metrics(spark, folder).collect()}
        found = {r[:2]: r.approx_ids for r in jobs.approx_distinct_ids_by_area_month(spark, folder).collect()}
        assert found.keys() == exact.keys()
        assert all(abs(found[k] - n) <= max(2, 0.05 * n) for k, n in exact.items())


def test_estimated_hotspots_hold_all_clearly_dense_cells(spark):
    folder = data_dir("sf0.01")
    exact = {(r.lat_cell, r.lon_cell): r["count"] for r in jobs.hotspot_density(spark, folder).collect()}
    found = {(r.lat_cell, r.lon_cell): r.approx_count for r in jobs.approx_top_hotspot_cells(spark, folder).collect()}
    total, twentieth = sum(exact.values()), sorted(exact.values())[-20]
    assert len(found) == 20
    assert all(abs(n - exact[cell]) <= 0.001 * total for cell, n in found.items())
    assert all(cell in found for cell, n in exact.items() if n > twentieth + 0.002 * total)


def test_forest_beats_the_larger_class_and_scores_each_area_once(panel):
    fit = risk_models.fit_forest(panel, num_trees=20)
    share = fit.split.where("split = 'test'").agg(F.avg("high_risk")).first()[0]
    assert risk_models.forest_accuracy(fit).first().accuracy > max(share, 1 - share)
    scores = risk_models.forest_risk_scores(panel, fit).collect()
    assert sorted(r.community_area for r in scores) == sorted(r[0] for r in panel.select("community_area").distinct().collect())
    assert all(0 <= r.rf_risk_score <= 1 for r in scores)


def test_report_holds_the_summary_and_the_trend(spark):
    folder = data_dir("sf0.001")
    report = jobs.final_report_figures(spark, folder).first()
    flagged = cleaning.filter_gun_related(jobs.clean(spark, folder))
    assert report[:4] == tuple(summaries.incident_summary(flagged).first())
    assert [tuple(r) for r in report.recent_trend] == [tuple(r) for r in jobs.recent_trend(spark, folder).collect()]
    assert len(report.top_areas) == 5
