"""Cleaning and panel semantics on a small hand-built feed with odd rows.

All rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from areawatch.operators import cleaning, panel, summaries
from areawatch.operators.features import high_risk_label, lag_features
from areawatch.operators.risk import count_based_risk, reduction_scenario
from areawatch.sources.documents import scan_indicators, standardize_columns

COLS = ("fetched_at", "id", "date", "primary_type", "description", "arrest", "domestic", "community_area",
        "latitude", "longitude")
ROWS = [
    (1, "1", "2024-01-05T22:10:00.000", "BATTERY", "AGGRAVATED - HANDGUN", "true", "false", "1", "41.905", "-87.705"),
    (2, "2", "2024-01-31T23:59:59.000", "HOMICIDE", "FIRST DEGREE", "FALSE", "true", "1.0", "41.906", "-87.704"),
    (3, "3", "2024-01-10T08:00:00.000", "THEFT", "OVER $500", "true", "false", "1", "41.915", "-87.715"),
    (4, "4", "2024-01-12T01:00:00.000", "ROBBERY", "NO WEAPON", "false", "false", "2", "41.805", "-87.605"),
    (5, "4", "03/10/2024 02:30:00 AM", "THEFT", "NO WEAPON", "true", "false", "2", "41.805", "-87.605"),
    (6, "5", "not a date", "ASSAULT", "SIMPLE", "false", "false", "2", "41.805", "-87.605"),
    (7, "6", "2024-03-01T00:00:00.000", "CRIMINAL DAMAGE", "shots fired", None, "yes", "1", None, None),
    (8, "7", "2024-03-15T12:00:00.000", "battery", None, "false", "true", "2", "x", "-87.605"),
    (9, "8", "2024-03-20T18:00:00.000", "ASSAULT", "SIMPLE", "true", "false", None, "41.755", "-87.655"),
    (10, None, "2024-02-02T09:00:00.000", "HOMICIDE", "RECKLESS", "true", "false", "3", "41.705", "-87.555"),
]
# A made-up indicator sheet: padded mixed-case headers, a quoted name with a comma, a total line.
SHEET = ("Community Area Number ,COMMUNITY AREA NAME, HARDSHIP INDEX\r\n"
         "1,\"NORTH, EAST\",10\r\n2,SOUTH,40\r\n,CITY TOTAL,25\r\n\r\n")


@pytest.fixture(scope="module")
def records(spark):
    base = dt.datetime(2024, 4, 1)
    data = [(base + dt.timedelta(hours=r[0]),) + r[1:] for r in ROWS]
    df = spark.createDataFrame(data, ", ".join(f"{c} {'timestamp' if c == 'fetched_at' else 'string'}" for c in COLS))
    for c in ("location_description", "beat", "district", "ward"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    return df


@pytest.fixture(scope="module")
def indicators(spark):
    sheets = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), SHEET)], "sheet_id bigint, fetched_at timestamp, body string")
    return scan_indicators(sheets)


@pytest.fixture(scope="module")
def built(records, indicators):
    clean = cleaning.clean_incidents(records)
    return clean, panel.area_month_panel(clean, indicators)


def test_clean_drops_unreadable_dates_and_keeps_latest_version(built):
    clean, _ = built
    rows = {r.id: r for r in clean.collect()}
    assert len(rows) == 8 and "5" not in rows
    assert rows["4"].primary_type == "THEFT" and rows["4"].date == dt.datetime(2024, 3, 10, 2, 30)
    assert rows["2"].community_area == 1 and rows["6"].domestic is None and rows["6"].arrest is None
    assert rows["7"].latitude is None and rows["7"].gun_related
    assert not rows["3"].gun_related and rows["4"].gun_related


def test_panel_counts_and_zscores(built):
    _, p = built
    got = {(r.community_area, r.month_start): r for r in p.collect()}
    assert set(got) == {(1, dt.date(2024, 1, 1)), (1, dt.date(2024, 3, 1)), (2, dt.date(2024, 3, 1)),
                        (3, dt.date(2024, 2, 1))}
    a = got[(1, dt.date(2024, 1, 1))]
    assert (a.incident_count, a.arrests, a.domestic, a.fatalities, a.injuries) == (2, 1, 1, 1, 1)
    c = got[(3, dt.date(2024, 2, 1))]
    assert (c.incident_count, c.arrests, c.fatalities) == (0, 1, 1) and c.z_hardship_index is None
    assert a.z_hardship_index == pytest.approx(-0.57735, abs=1e-5)
    assert got[(2, dt.date(2024, 3, 1))].z_hardship_index == pytest.approx(1.154701, abs=1e-5)
    assert a.community_area_name == "NORTH, EAST"


def test_trend_kpis_summary_and_labels(built):
    clean, p = built
    flagged = cleaning.filter_gun_related(clean)
    trend = {r.month_start.month: r["count"] for r in summaries.monthly_trend(flagged).collect()}
    assert trend == {1: 2, 2: 1, 3: 4}
    k = summaries.kpi_totals(p).first()
    assert (k.total_incidents, k.total_injuries, k.total_fatalities, k.total_arrests, k.total_domestic,
            k.last_month_incidents) == (5, 1, 2, 3, 2, 3)
    s = summaries.incident_summary(flagged).first()
    assert (s.total_incidents, s.arrests, s.domestic, s.latest_month) == (7, 4, 2, dt.date(2024, 3, 1))
    labels = {(r.community_area, r.month_start.month): r.high_risk for r in high_risk_label(p).collect()}
    assert labels == {(1, 1): 1, (1, 3): 0, (2, 3): 1, (3, 2): 0}
    lags = {(r.community_area, r.month_start.month): r.incident_count_lag1 for r in lag_features(p).collect()}
    assert lags[(1, 3)] == 2 and lags[(1, 1)] == 0


def test_count_risk_and_scenario(built):
    _, p = built
    risk = {r.community_area: r.risk_score for r in count_based_risk(p).collect()}
    assert risk == {1: 0.5, 2: 1.0, 3: 0.0}
    sc = {r.community_area: (r.adjusted_incidents, r.adjusted_risk) for r in reduction_scenario(p, 20).collect()}
    assert sc[1] == pytest.approx((0.8, 0.5)) and sc[2] == pytest.approx((1.6, 1.0)) and 3 not in sc


def test_header_standardization(spark):
    sheets = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), SHEET)], "sheet_id bigint, fetched_at timestamp, body string")
    names = [r.name for r in standardize_columns(sheets).orderBy("position").collect()]
    assert names == ["community_area_number", "community_area_name", "hardship_index"]


def test_results_do_not_depend_on_partitioning(records, indicators):
    one = panel.area_month_panel(cleaning.clean_incidents(records.coalesce(1)), indicators)
    many = panel.area_month_panel(cleaning.clean_incidents(records.repartition(7)), indicators)
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, many.collect()), key=repr)
