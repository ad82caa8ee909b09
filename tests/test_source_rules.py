"""Rules for damaged, missing and reversed inputs, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from areawatch.functions.time import parse_event_time
from areawatch.operators import cleaning, filters, panel
from areawatch.plans import jobs, refresh
from areawatch.sources import documents, feed_pages, stages

SHEET = "sheet_id long, fetched_at timestamp, body string"


def test_damaged_page_stops_the_read(spark, tmp_path):
    (tmp_path / "page.json").write_text('[{"id": "1"}, {"id": "2"}]\n[{"id": "3"}, {"id"\n')
    with pytest.raises(Exception, match="MALFORMED"):
        feed_pages.scan_json_pages(spark, str(tmp_path)).collect()


def test_quoted_names_keep_commas_and_quotes(spark):
    body = 'Community Area Number,COMMUNITY AREA NAME,\tHardship Index \r\n7,"The ""Old"" Mill, East",12\r\n'
    sheet = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), body)], SHEET)
    row = documents.scan_indicators(sheet).first()
    assert (row.community_area, row.community_area_name, row.hardship_index) == (7, 'The "Old" Mill, East', 12.0)
    assert [r.name for r in documents.standardize_columns(sheet).orderBy("position").collect()][2] == "hardship_index"


def test_panel_without_indicator_sheet(spark):
    clean = cleaning.clean_incidents(jobs.records(spark, data_dir("sf0.001")))
    counts = panel.monthly_area_metrics(clean)
    bare = panel.area_month_panel(clean, documents.scan_indicators(spark.createDataFrame([], SHEET)))
    assert bare.count() == counts.count() and bare.where("hardship_index is not null or z_hardship_index is not null").isEmpty()


def test_second_sixty_is_not_a_time(spark):
    texts = ["2023-05-01T13:45:60.000", "05/01/2023 01:45:60 PM", "2023-05-01T13:45:59.000"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_event_time("t").alias("d")).collect()
    assert [r.d for r in rows] == [None, None, dt.datetime(2023, 5, 1, 13, 45, 59)]


def test_reversed_months_select_nothing(spark):
    rows = spark.createDataFrame([(dt.date(2023, 5, 1),)], "month_start date")
    assert filters.filter_month_range(rows, "2023-05-20", "2023-05-10").isEmpty()
    assert filters.filter_month_range(rows, "2023-05-10", "2023-05-20").count() == 1


def test_extract_window_ends_at_as_of(spark):
    rows = jobs.extract_incident_window(spark, data_dir("sf0.001"), start="2019-01-01 00:00:00", as_of="2023-06-30 00:00:00")
    days = [r.d for r in rows.select(parse_event_time("date").alias("d")).collect()]
    assert days and min(days) >= dt.datetime(2022, 6, 30) and max(days) <= dt.datetime(2023, 6, 30)


def test_missing_sources_give_no_rows(spark, tmp_path):
    found = jobs.first_available_source(spark, str(tmp_path))
    assert found.isEmpty() and found.columns[-1] == "source"


def test_quoted_line_breaks_stay_in_their_field(spark):
    body = 'Community Area Number,COMMUNITY AREA NAME,HARDSHIP INDEX\r\n7,"The Old\r\nMill, ""East""",12\n8,"b",13\r\n'
    rows = documents.scan_indicators(spark.createDataFrame([(1, dt.datetime(2024, 1, 1), body)], SHEET)).orderBy("community_area").collect()
    assert [(r.community_area, r.hardship_index) for r in rows] == [(7, 12.0), (8, 13.0)]
    assert rows[0].community_area_name.replace("\r\n", "\n") == 'The Old\nMill, "East"'


def test_area_numbers_keep_their_integer_part(spark):
    texts = {"24.99999999999": 24, " 25.0": 25, "7": 7, ".9": 0, "-3.7": -3, "+8.": 8, "99999999999": None, "x": None, "": None, None: None}
    rows = spark.createDataFrame([(t, t) for t in texts], "id string, community_area string")
    assert {r.id: r.community_area for r in cleaning.valid_area_rows(rows).collect()} == {t: n for t, n in texts.items() if n is not None}


def test_short_flags_are_an_option(spark):
    short = jobs.normalize_booleans(spark, data_dir("sf0.001"), short=True)
    assert short.columns == jobs.normalize_booleans(spark, data_dir("sf0.001")).columns
    flags = spark.createDataFrame([("1", "t", "F")], "id string, arrest string, domestic string")
    assert [cleaning.normalize_booleans(flags, short).first()[2::2] for short in (True, False)] == [(True, False), (None, None)]


def test_a_second_run_replaces_the_stage(spark, tmp_path):
    folder = str(tmp_path / "stage")
    assert stages.current_stage(spark, folder) is None
    for scale in ("sf0.01", "sf0.001"):
        returned = jobs.clean_incidents(spark, data_dir(scale), folder)
        stored = stages.current_stage(spark, folder, returned.schema)
        assert stored.count() == returned.count() == jobs.clean(spark, data_dir(scale)).count()
    (tmp_path / "stage" / "v99999999999999999999-stopped").mkdir()
    assert stages.current_stage(spark, folder).count() == returned.count()
    empty = jobs.extract_incident_window(spark, data_dir("sf0.001"), "1900-01-01", "1900-01-02", folder=str(tmp_path / "raw"))
    assert empty.count() == stages.current_stage(spark, str(tmp_path / "raw")).count() == 0


def test_resumed_refresh_completes_charts_and_keeps_finished_stages(spark, tmp_path):
    """Incidents without coordinates leave the hotspot chart rightly empty."""
    folder, root = tmp_path / "tables", str(tmp_path / "stages")
    jobs.records(spark, data_dir("sf0.001")).withColumn("latitude", F.lit(None).cast("string")).write.parquet(str(folder / "incident_records.parquet"))
    for name in ("indicator_sheets", "boundary_documents"):
        jobs.T.read_table(spark, data_dir("sf0.001"), name).write.parquet(str(folder / f"{name}.parquet"))
    first = refresh.run_refresh(spark, str(folder), root, *jobs.ALL_DATES).collect()

    def written() -> dict:
        return {p: p.stat().st_mtime_ns for p in (tmp_path / "stages").rglob("part-*")}

    before = written()
    assert refresh.run_refresh(spark, str(folder), root, *jobs.ALL_DATES, resume=True).collect() == first and written() == before
    (tmp_path / "stages" / "area_map").rename(tmp_path / "lost")
    assert refresh.run_refresh(spark, str(folder), root, *jobs.ALL_DATES, resume=True).collect() == first
    assert spark.read.parquet(f"{root}/area_map").count() == spark.read.parquet(str(tmp_path / "lost")).count() > 0
