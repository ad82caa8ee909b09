"""Event-time texts made up for the test."""

from __future__ import annotations

import datetime as dt

from areawatch.constants import FEED_COLUMNS
from areawatch.functions.time import ISO_TEXT, parse_event_time
from areawatch.operators.cleaning import extract_incident_window

TEXTS = {
    "2023-05-01T13:45:00.250": dt.datetime(2023, 5, 1, 13, 45, 0, 250_000),
    "2023-03-12T02:30:59.000": dt.datetime(2023, 3, 12, 2, 30, 59),
    "2023-05-01T13:45:00.000\n": dt.datetime(2023, 5, 1, 13, 45),
    "05/01/2023 12:45:09 AM": dt.datetime(2023, 5, 1, 0, 45, 9),
    "05/01/2023 12:00:00 PM": dt.datetime(2023, 5, 1, 12),
    "05/01/2023 01:45:00 PM": dt.datetime(2023, 5, 1, 13, 45),
    **dict.fromkeys((
        "2023-02-30T13:45:00.000", "2023-13-01T13:45:00.000", "2023-05-01T24:00:00.000", "2023-05-01T13:45:60.000", "2023-05-01T13:45:00",
        " 2023-05-01T13:45:00.000", "2023-05-01 13:45:00.000", "05/01/2023 13:45:00 PM", "05/01/2023 00:45:00 AM", "5/1/2023 01:45:00 PM", "x", "", None)),
}


def test_known_layouts_are_read(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "date string").select("date", parse_event_time("date").alias("time")).collect()
    assert {r.date: r.time for r in rows} == TEXTS


def test_a_text_is_matched_once_for_each_layout(spark, capsys):
    capsys.readouterr()
    spark.range(1).selectExpr("cast(id as string) date").select(parse_event_time("date").alias("time")).explain()
    plan = capsys.readouterr().out
    assert plan.count("RLIKE") <= 2 and "regexp_extract" not in plan


def test_a_window_parses_times_once_for_each_bound(spark, capsys):
    records = spark.createDataFrame([(t,) for t in TEXTS], "date string")
    records = records.selectExpr("date", *(f"cast(null as string) {c}" for c in FEED_COLUMNS if c != "date"))
    found = extract_incident_window(records, "2023-05-01", "2023-05-01T13:45:00")
    assert {r.date for r in found.collect()} == {t for t, time in TEXTS.items() if time and dt.datetime(2023, 5, 1) <= time <= dt.datetime(2023, 5, 1, 13, 45)}
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count(ISO_TEXT) == 2
