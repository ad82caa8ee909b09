"""Jobs over a folder of input tables: each takes ``(spark, tables_dir)``.

A job reads the input tables it needs (Parquet, so column pruning and filter
pushdown reach the scan), composes the operators and returns a DataFrame.
Jobs whose purpose includes storing a stage write it under the shared checkpoint
root and return the stored rows. The clean, raw and panel stages have a folder of
their own, in which each run's table takes the place of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areawatch.operators import (area_series, boundaries, briefings, calibration, cleaning, clusters, dashboard, features, filters, history,
                                 hotspot_maps, intake, logistic, near_repeats,
                                 panel as panel_ops, risk, sketches, spatial, summaries)
from areawatch.plans import refresh, report, risk_models
from areawatch.session import cut_lineage, run_folder, stage_folder
from areawatch.sources import documents, stages
from areawatch.sources import tables as T

#: A window that holds every date the feed can have.
ALL_DATES = ("1900-01-01 00:00:00", "2999-12-31 23:59:59")


# ---------------------------------------------------------------- building blocks

def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.incident_records(spark, tables_dir)


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_incidents(records(spark, tables_dir))


def flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.filter_gun_related(clean(spark, tables_dir))


def indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.scan_indicators(T.indicator_sheets(spark, tables_dir))


def panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_ops.area_month_panel(clean(spark, tables_dir), indicators(spark, tables_dir))


# ---------------------------------------------------------------- cleaning

def parse_event_time(spark, tables_dir):
    """Readable event times of the feed records."""
    return cleaning.parse_event_time(records(spark, tables_dir))


def normalize_booleans(spark, tables_dir, short: bool = False):
    """Arrest and domestic text mapped to booleans as the batch path does; ``short`` also accepts t and f."""
    return cleaning.normalize_booleans(records(spark, tables_dir), short)


def calendar_features(spark, tables_dir):
    """Calendar parts of each readable event time."""
    return cleaning.calendar_features(records(spark, tables_dir))


def flag_gun_related(spark, tables_dir):
    """Gun-related flag of each feed record."""
    return cleaning.flag_gun_related(records(spark, tables_dir))


def flag_severity(spark, tables_dir):
    """Homicide and injury flags of each feed record."""
    return cleaning.flag_severity(records(spark, tables_dir))


def valid_area_rows(spark, tables_dir):
    """Feed records with a numeric area."""
    return cleaning.valid_area_rows(records(spark, tables_dir))


def valid_geo_points(spark, tables_dir):
    """Feed records with numeric coordinates."""
    return cleaning.valid_geo_points(records(spark, tables_dir))


def dedup_latest(spark, tables_dir):
    """Latest version of each feed record id."""
    return cleaning.dedup_latest(records(spark, tables_dir))


def clean_incidents(spark, tables_dir, folder: str | None = None):
    """The clean stage, stored partitioned by month in place of the earlier one and read back."""
    return stages.replace_stage(clean(spark, tables_dir), folder or stage_folder(spark, "clean_incidents"), partition_by="month_start")


def filter_gun_related(spark, tables_dir):
    """Flagged clean incidents."""
    return flagged(spark, tables_dir)


def cap_rows(spark, tables_dir, max_rows: int = 250_000):
    """The earliest ``max_rows`` readable records."""
    return cleaning.cap_rows(records(spark, tables_dir), max_rows)


def union_batches(spark, tables_dir):
    """Feed records and bulk export appended by column name."""
    return cleaning.union_batches(records(spark, tables_dir), T.bulk_export_rows(spark, tables_dir))


def merge_bulk_export(spark, tables_dir):
    """Feed and bulk export as one clean, deduplicated table."""
    return cleaning.merge_bulk_export(records(spark, tables_dir), T.bulk_export_rows(spark, tables_dir))


def extract_incident_window(spark, tables_dir, start=None, end=None, as_of=None, folder: str | None = None):
    """Records in a date window, stored as the raw stage in place of the earlier one and read back.

    If either bound is missing, the window is the 365 days up to ``as_of``.
    """
    df = cleaning.extract_incident_window(records(spark, tables_dir), start, end, as_of)
    return stages.replace_stage(df, folder or stage_folder(spark, "extract_incident_window"))


def extract_all_incidents(spark, tables_dir):
    """The raw stage with every record whose date can be read."""
    return extract_incident_window(spark, tables_dir, *ALL_DATES)


# ---------------------------------------------------------------- documents

def scan_indicators(spark, tables_dir):
    """Typed per-area indicator rows of the latest sheet."""
    return indicators(spark, tables_dir)


def standardize_columns(spark, tables_dir):
    """Standardized header names of the latest indicator sheet."""
    return documents.standardize_columns(T.indicator_sheets(spark, tables_dir))


def scan_boundaries(spark, tables_dir):
    """One row per boundary feature."""
    return documents.scan_boundaries(T.boundary_documents(spark, tables_dir))


def boundary_key(spark, tables_dir):
    """The property that carries the area number."""
    return documents.boundary_key(T.boundary_documents(spark, tables_dir))


def resolve_key_aliases(spark, tables_dir):
    """Column names of each source after standardization and alias rules."""
    sheets = T.indicator_sheets(spark, tables_dir)
    sheet_names = documents.standardize_columns(sheets).select(
        F.lit("indicator_sheets").alias("source"), "position",
        F.when(F.col("name") == "community_area_number", F.lit("community_area")).otherwise(F.col("name")).alias("name"),
    )
    tables = [
        (table, position, name)
        for table in (T.BULK_EXPORT_ROWS, T.INCIDENT_RECORDS)
        for position, name in enumerate(documents.resolve_aliases(T.read_table(spark, tables_dir, table).columns), 1)
    ]
    return sheet_names.unionByName(spark.createDataFrame(tables, "source string, position int, name string"))


# ---------------------------------------------------------------- panel

def monthly_area_metrics(spark, tables_dir):
    """Gun-related counts per area and month."""
    return panel_ops.monthly_area_metrics(clean(spark, tables_dir))


def join_indicators(spark, tables_dir):
    """Monthly counts with the area indicators attached."""
    return panel_ops.join_indicators(panel_ops.monthly_area_metrics(clean(spark, tables_dir)),
                                     indicators(spark, tables_dir))


def indicator_zscores(spark, tables_dir):
    """Statistics behind the panel z-scores."""
    joined = join_indicators(spark, tables_dir)
    return panel_ops.indicator_zscores(joined)


def area_month_panel(spark, tables_dir, folder: str | None = None):
    """The flagship panel, stored as the panel stage in place of the earlier one and read back."""
    return stages.replace_stage(panel(spark, tables_dir), folder or stage_folder(spark, "area_month_panel"))


# ---------------------------------------------------------------- summaries

def monthly_trend(spark, tables_dir):
    return summaries.monthly_trend(flagged(spark, tables_dir))


def counts_by_hour(spark, tables_dir):
    return summaries.counts_by_hour(flagged(spark, tables_dir))


def counts_by_weekday(spark, tables_dir):
    return summaries.counts_by_weekday(flagged(spark, tables_dir))


def area_totals(spark, tables_dir):
    return summaries.area_totals(panel(spark, tables_dir))


def kpi_totals(spark, tables_dir):
    return summaries.kpi_totals(panel(spark, tables_dir))


def incident_summary(spark, tables_dir):
    return summaries.incident_summary(flagged(spark, tables_dir))


def distinct_types(spark, tables_dir):
    return summaries.distinct_types(flagged(spark, tables_dir))


def default_month_window(spark, tables_dir):
    return summaries.default_month_window(panel(spark, tables_dir), flagged(spark, tables_dir))


def top_incident_types(spark, tables_dir):
    return summaries.top_incident_types(flagged(spark, tables_dir))


def recent_trend(spark, tables_dir):
    return summaries.recent_trend(summaries.monthly_trend(flagged(spark, tables_dir)))


def area_domain(spark, tables_dir):
    return summaries.area_domain(flagged(spark, tables_dir), panel(spark, tables_dir))


def hotspot_density(spark, tables_dir, cell: float = 0.01):
    return summaries.hotspot_density(flagged(spark, tables_dir), cell)


# ---------------------------------------------------------------- filters and risk

def filter_month_range(spark, tables_dir, date_from="2023-01-15", date_to="2023-06-10"):
    """Panel rows between two dates widened to whole months."""
    rows = filters.filter_month_range(panel(spark, tables_dir), date_from, date_to)
    return rows.select("community_area", "month_start", "incident_count")


def filter_types_areas(spark, tables_dir, types=("BATTERY", "ROBBERY"), areas=(25, 8, 43)):
    """Flagged incidents of chosen types and areas."""
    rows = filters.filter_types_areas(flagged(spark, tables_dir), types, areas)
    return rows.select("id", "primary_type", "community_area", "month_start")


def latest_month_slice(spark, tables_dir):
    return filters.latest_month_slice(panel(spark, tables_dir)).select(
        "community_area", "month_start", "incident_count")


def latest_row_per_area(spark, tables_dir):
    return filters.latest_row_per_area(panel(spark, tables_dir)).select(
        "community_area", "month_start", "incident_count")


def count_based_risk(spark, tables_dir):
    return risk.count_based_risk(panel(spark, tables_dir))


def reduction_scenario(spark, tables_dir, pct: float = 0):
    return risk.reduction_scenario(panel(spark, tables_dir), pct)


# ---------------------------------------------------------------- models

def stored_panel(spark, tables_dir, label: str = "panel") -> DataFrame:
    """The panel computed once and stored, so model steps read it instead of the raw feed."""
    out = run_folder(spark, label)
    return stages.write_and_read(panel(spark, tables_dir), f"{out}/panel")


def high_risk_label(spark, tables_dir):
    return features.high_risk_label(stored_panel(spark, tables_dir))


def lag_features(spark, tables_dir):
    return features.lag_features(stored_panel(spark, tables_dir))


def feature_table(spark, tables_dir):
    return features.feature_table(stored_panel(spark, tables_dir))


def split_random(spark, tables_dir):
    rows = features.split_random(features.feature_table(stored_panel(spark, tables_dir)))
    return rows.select("community_area", "month_start", "split")


def split_stratified(spark, tables_dir):
    rows = features.split_stratified(features.feature_table(stored_panel(spark, tables_dir)))
    return rows.select("community_area", "month_start", "high_risk", "split")


def standardize_features(spark, tables_dir):
    p = stored_panel(spark, tables_dir)
    split = risk_models.split_features(p)
    return features.standardize_features(split.where(F.col("split") == "train"), features.feature_names(p))


def logistic_weights(spark, tables_dir):
    fit = risk_models.fit_logistic(stored_panel(spark, tables_dir))
    return logistic.weights_table(spark, fit.features, fit.weights)


def logistic_predict(spark, tables_dir):
    fit = risk_models.fit_logistic(stored_panel(spark, tables_dir))
    return risk_models.logistic_predictions(fit)


def classification_metrics(spark, tables_dir):
    fit = risk_models.fit_logistic(stored_panel(spark, tables_dir))
    return logistic.classification_metrics(risk_models.logistic_predictions(fit))


def logistic_lbfgs_risk(spark, tables_dir):
    fit = risk_models.fit_logistic(stored_panel(spark, tables_dir), solver="lbfgs")
    return logistic.weights_table(spark, fit.features, fit.weights)


METRICS_SCHEMA = "accuracy double, precision double, recall double, f1 double"


def train_logistic_risk(spark, tables_dir):
    """Fit, store the test metrics as JSON and the ranking as a table; return the stored ranking."""
    out = run_folder(spark, "train_logistic_risk")
    p = stored_panel(spark, tables_dir)
    fit = risk_models.fit_logistic(p)
    metrics = logistic.classification_metrics(risk_models.logistic_predictions(fit))
    stages.write_json_record(metrics.select("accuracy", "precision", "recall", "f1"), f"{out}/metrics")
    return stages.write_and_read(risk_models.logistic_ranking(p, fit), f"{out}/ranking")


def logistic_risk_ranking_history(spark, tables_dir):
    p = stored_panel(spark, tables_dir)
    fit = risk_models.fit_logistic(p)
    return risk_models.logistic_ranking(p, fit, lags="history")


def yearly_risk_backtest(spark, tables_dir):
    """Whether the logistic model, trained on all earlier years, foresees each year's high-risk months."""
    return risk_models.yearly_backtest(stored_panel(spark, tables_dir))


def calibrate_risk(spark, tables_dir):
    """How well the logistic probabilities and the risks calibrated from them rank and fit the test rows.

    The test rows' risks are stored as a table of their own.
    """
    fit = risk_models.fit_logistic(stored_panel(spark, tables_dir))
    out = run_folder(spark, "calibrate_risk")
    risks = stages.write_and_read(risk_models.calibrated_risks(fit), f"{out}/labelled")
    stages.write_stage(risks.select("community_area", "month_start", "probability", "calibrated"), f"{out}/risks")
    raw = calibration.score_quality(risks.withColumnRenamed("probability", "raw"), "raw")
    return raw.unionByName(calibration.score_quality(risks, "calibrated"))


def top_risk_areas(spark, tables_dir, ranking: str = "logistic"):
    if ranking == "count":
        r = risk.count_based_risk(panel(spark, tables_dir))
    else:
        p = stored_panel(spark, tables_dir)
        r = risk_models.logistic_ranking(p, risk_models.fit_logistic(p))
    return risk.top_risk_areas(r)


def forest_accuracy(spark, tables_dir):
    return risk_models.forest_accuracy(risk_models.fit_forest(stored_panel(spark, tables_dir)))


def forest_risk_scores(spark, tables_dir):
    p = stored_panel(spark, tables_dir)
    return risk_models.forest_risk_scores(p, risk_models.fit_forest(p))


def train_forest_risk(spark, tables_dir):
    """Fit the forest, report its accuracy, and rewrite the stored panel with rf_risk_score.

    The scored panel is first written beside the panel and then copied over
    it, so no table is overwritten while it is being read.
    """
    out = run_folder(spark, "train_forest_risk")
    panel_path = f"{out}/panel"
    p = stages.write_and_read(panel(spark, tables_dir), panel_path)
    fit = risk_models.fit_forest(p)
    stages.write_json_record(risk_models.forest_accuracy(fit), f"{out}/forest_metrics")
    scored = risk.attach_forest_scores(p, risk_models.forest_risk_scores(p, fit))
    staged = stages.write_and_read(scored, f"{out}/panel_scored")
    return stages.write_and_read(staged, panel_path)


# ---------------------------------------------------------------- maps and dashboard views

def area_totals_with_boundaries(spark, tables_dir):
    """Area totals matched to boundary geometries."""
    return spatial.area_totals_with_boundaries(summaries.area_totals(panel(spark, tables_dir)),
                                               T.boundary_documents(spark, tables_dir))


def locate_missing_areas(spark, tables_dir):
    """Areas of incidents that came without an area number, by the boundary around them."""
    return boundaries.locate_missing_areas(clean(spark, tables_dir), T.boundary_documents(spark, tables_dir))


def area_clusters(spark, tables_dir):
    """Areas with many incidents that lie among others like them."""
    docs = T.boundary_documents(spark, tables_dir)
    with_boundary = spatial.feature_areas(docs).select("community_area").distinct()
    totals = summaries.area_totals(panel(spark, tables_dir)).join(with_boundary, "community_area", "left_semi")
    stored = stages.write_and_read(totals, f"{run_folder(spark, 'area_clusters')}/totals")
    return clusters.area_clusters(stored, boundaries.neighbouring_areas(docs))


def smoothed_hotspots(spark, tables_dir):
    """The smooth density surface of flagged incidents on map pixels."""
    surface = hotspot_maps.smoothed_density(flagged(spark, tables_dir))
    return hotspot_maps.relative_density(stages.write_and_read(surface, f"{run_folder(spark, 'smoothed_hotspots')}/surface"))


def zoom_level_hotspots(spark, tables_dir):
    """Counts of flagged incidents in map squares from city to block size."""
    return hotspot_maps.zoom_level_counts(flagged(spark, tables_dir))


def stored_incident_counts(spark, tables_dir, cell: float | None = None) -> DataFrame:
    """Flagged incidents counted once by month, type and area (and grid cell), stored for the views."""
    counts = dashboard.incident_counts(flagged(spark, tables_dir), cell)
    return stages.write_and_read(counts, f"{run_folder(spark, 'incident_counts')}/counts")


def dashboard_view_kpis(spark, tables_dir):
    """KPI cards for every dashboard request."""
    return dashboard.view_kpis(T.view_requests(spark, tables_dir), stored_panel(spark, tables_dir))


def dashboard_view_trend(spark, tables_dir):
    """Monthly flagged counts for every dashboard request."""
    return dashboard.view_trend(T.view_requests(spark, tables_dir), stored_incident_counts(spark, tables_dir))


def dashboard_view_hotspots(spark, tables_dir, cell: float = 0.01):
    """Grid-cell point counts for every dashboard request."""
    return dashboard.view_hotspots(T.view_requests(spark, tables_dir), stored_incident_counts(spark, tables_dir, cell), cell)


def dashboard_view_scenario(spark, tables_dir):
    """What-if table for every dashboard request."""
    return dashboard.view_scenario(T.view_requests(spark, tables_dir), stored_panel(spark, tables_dir))


def dashboard_view_area_map(spark, tables_dir):
    """Choropleth totals for every dashboard request, limited to areas with a feature."""
    matched = spatial.feature_areas(T.boundary_documents(spark, tables_dir))
    return dashboard.view_area_map(T.view_requests(spark, tables_dir), stored_panel(spark, tables_dir), matched)


def dashboard_view_top_types(spark, tables_dir):
    """The most frequent offence types for every dashboard request."""
    return dashboard.view_top_types(T.view_requests(spark, tables_dir), stored_incident_counts(spark, tables_dir))


def dashboard_view_points(spark, tables_dir):
    """The incident points of every dashboard request in offline map mode."""
    columns = ("id", "month_start", "primary_type", "community_area", "latitude", "longitude")
    rows = stages.write_and_read(flagged(spark, tables_dir).select(*columns), f"{run_folder(spark, 'points')}/flagged")
    return dashboard.view_points(T.view_requests(spark, tables_dir), rows)


def dashboard_filter_options(spark, tables_dir):
    """Type choices, area choices and default window of the dashboard."""
    return dashboard.filter_options(stored_incident_counts(spark, tables_dir))


def emerging_hotspots(spark, tables_dir, cell: float = 0.01):
    """Grid cells by the growth of their incidents over the last twelve months."""
    return summaries.emerging_hotspots(stored_incident_counts(spark, tables_dir, cell))


def near_repeat_incidents(spark, tables_dir, days: int = 14, metres: float = 400):
    """Flagged incidents that follow others close by within ``days``."""
    points = flagged(spark, tables_dir).where("latitude is not null and longitude is not null").select(
        "id", "community_area", "date", "latitude", "longitude")
    stored = stages.write_and_read(points, f"{run_folder(spark, 'near_repeats')}/points")
    return near_repeats.near_repeats(stored, days, metres)


# ---------------------------------------------------------------- feed deliveries

def intake_reconciliation(spark, tables_dir):
    """Where every delivered record ended, per delivery day; unreadable records are set aside.

    Stores the unreadable records and the outcomes, and fails if the outcomes
    do not account for every record.
    """
    out = run_folder(spark, "intake")
    raw = records(spark, tables_dir)
    quarantine = stages.write_and_read(intake.unreadable_records(raw), f"{out}/quarantine")
    outcomes = stages.write_and_read(intake.intake_outcomes(raw), f"{out}/outcomes")
    total, unreadable, least = outcomes.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)),
        F.coalesce(F.sum(F.when(F.col("outcome") == "unreadable_date", F.col("row_count"))), F.lit(0)),
        F.coalesce(F.min("row_count"), F.lit(1))).first()
    if (total, unreadable) != (raw.count(), quarantine.count()) or least < 1:
        raise ValueError(f"outcomes in {out} cover {total} records, {unreadable} unreadable; the feed holds other numbers")
    return outcomes


def count_maturity_by_delivery(spark, tables_dir):
    """How complete each month's count was at every delivery month."""
    return intake.count_maturity(records(spark, tables_dir))


def estimate_incomplete_months(spark, tables_dir):
    """What recent months' counts will have grown to once late records have arrived."""
    known = intake.known_counts(records(spark, tables_dir))
    return intake.estimate_incomplete_months(stages.write_and_read(known, f"{run_folder(spark, 'known_counts')}/known"))


# ---------------------------------------------------------------- areas over time

def stored_monthly_metrics(spark, tables_dir) -> DataFrame:
    """Gun-related counts per area and month, stored once for the steps that read them again."""
    return stages.write_and_read(monthly_area_metrics(spark, tables_dir), f"{run_folder(spark, 'monthly_metrics')}/monthly")


def area_trend_breaks(spark, tables_dir):
    """Months in which an area's level of gun-related incidents changed lastingly."""
    return area_series.trend_breaks(stored_monthly_metrics(spark, tables_dir))


def area_forecast(spark, tables_dir):
    """Each area's gun-related incidents for the next twelve months, with error bounds."""
    return area_series.area_forecast(stored_monthly_metrics(spark, tables_dir))


def incident_history(spark, tables_dir, folder: str | None = None):
    """Every state of the clean incident table, stored in place of the earlier history."""
    return stages.replace_stage(history.incident_history(records(spark, tables_dir)), folder or stage_folder(spark, "incident_history"))


def area_briefings(spark, tables_dir):
    """The last year of each area for its community partners."""
    out = run_folder(spark, "area_briefings")
    c = stages.write_and_read(clean(spark, tables_dir), f"{out}/clean", partition_by="month_start")
    p = stages.write_and_read(panel_ops.area_month_panel(c, indicators(spark, tables_dir)), f"{out}/panel")
    monthly = stages.write_and_read(panel_ops.monthly_area_metrics(c), f"{out}/monthly")
    ranking = risk_models.logistic_ranking(p, risk_models.fit_logistic(p))
    return briefings.area_briefings(monthly, cleaning.filter_gun_related(c), ranking)


def indicator_effects(spark, tables_dir):
    """How strongly each indicator goes with gun-related incidents, alone and beside the others."""
    return briefings.indicator_effects(stored_panel(spark, tables_dir))


# ---------------------------------------------------------------- sketches, charts and report

def approx_distinct_ids_by_area_month(spark, tables_dir):
    """Estimated distinct incident ids per area and month."""
    return sketches.approx_distinct_ids_by_area_month(clean(spark, tables_dir))


def approx_top_hotspot_cells(spark, tables_dir):
    """Estimated twenty densest hotspot cells."""
    return sketches.approx_top_hotspot_cells(flagged(spark, tables_dir))


def exploration_tables(spark, tables_dir):
    """Exploration chart data, each chart stored on its own; returns all charts."""
    out = run_folder(spark, "exploration_tables")
    c = stages.write_and_read(clean(spark, tables_dir), f"{out}/clean", partition_by="month_start")
    p = stages.write_and_read(panel_ops.area_month_panel(c, indicators(spark, tables_dir)), f"{out}/panel")
    charts = summaries.exploration_charts(cleaning.filter_gun_related(c), p)
    stored = [stages.write_and_read(df, f"{out}/charts/{name}") for name, df in charts.items()]
    result = stored[0]
    for df in stored[1:]:
        result = result.unionByName(df)
    return result


def final_report_figures(spark, tables_dir):
    """Report figures, with the report document written beside them."""
    out = run_folder(spark, "final_report_figures")
    c = stages.write_and_read(clean(spark, tables_dir), f"{out}/clean", partition_by="month_start")
    p = stages.write_and_read(panel_ops.area_month_panel(c, indicators(spark, tables_dir)), f"{out}/panel")
    fit = risk_models.fit_logistic(p)
    ranking = stages.write_and_read(risk_models.logistic_ranking(p, fit), f"{out}/ranking")
    metrics = logistic.classification_metrics(risk_models.logistic_predictions(fit))
    figures = report.report_figures(spark, cleaning.filter_gun_related(c), ranking, metrics,
                                    risk_models.forest_accuracy_or_null(p))
    report.write_report(figures, f"{out}/report")
    return spark.read.parquet(f"{out}/report/figures")


def full_refresh(spark, tables_dir, start=None, end=None, as_of=None):
    """The whole refresh into a fresh folder; one row per stage with its stored row count.

    The dates mean what they do for ``extract_incident_window``.
    """
    return refresh.run_refresh(spark, tables_dir, run_folder(spark, "full_refresh"), start, end, as_of)


def refresh_all_incidents(spark, tables_dir):
    """The whole refresh over records of all dates."""
    return full_refresh(spark, tables_dir, *ALL_DATES)


# ---------------------------------------------------------------- stage storage

def write_stage_table(spark, tables_dir, older: DataFrame | None = None):
    """Overwrite a stage path that holds an older table with the panel; store the model's metrics as JSON.

    ``older`` is the table first stored at the path; by default the counts of all
    months but the last, a smaller table with fewer columns.
    """
    out = run_folder(spark, "write_stage_table")
    path = f"{out}/panel"
    p = stored_panel(spark, tables_dir)
    if older is None:
        older = p.select("community_area", "month_start", "incident_count").where(
            F.col("month_start") < p.agg(F.max("month_start")).scalar())
    stages.write_stage(older, path)
    stages.write_stage(p, path)
    fit = risk_models.fit_logistic(p, solver="lbfgs")
    metrics = cut_lineage(logistic.classification_metrics(risk_models.logistic_predictions(fit)))
    stages.write_json_record(metrics, f"{out}/metrics")
    if stages.read_json_record(spark, f"{out}/metrics", metrics.schema).collect() != metrics.collect():
        raise ValueError(f"the metrics in {out}/metrics differ from those written")
    return stages.read_stage(spark, path, p.schema)


def scan_stage_csv(spark, tables_dir):
    """The clean stage stored as headed CSV and read back by column name."""
    out = run_folder(spark, "scan_stage_csv")
    c = clean(spark, tables_dir)
    stages.write_csv_stage(c, f"{out}/clean_csv")
    return stages.read_csv_stage(spark, f"{out}/clean_csv", c.schema)


# ---------------------------------------------------------------- dashboard source

SOURCE_SCHEMA = (
    "id string, date timestamp_ntz, primary_type string, description string, arrest boolean, domestic boolean, "
    "community_area int, latitude double, longitude double, month_start date, gun_related boolean, source int"
)
SOURCE_COLUMNS = ("id", "date", "primary_type", "description", "arrest", "domestic", "community_area",
                  "latitude", "longitude", "month_start", "gun_related")


def first_available_source(spark, tables_dir, clean_path: str | None = None):
    """Incidents for the dashboard from the first source with rows: stored clean table, feed, bulk export.

    A missing or empty source is skipped; other read errors are raised. The
    feed is cleaned as the batch path does; the bulk export follows the
    dashboard path (no deduplication, one-letter flags accepted).
    """
    if clean_path is None:
        clean_path = f"{run_folder(spark, 'first_available_source')}/clean"
    if stages.stage_has_rows(spark, clean_path):
        chosen, source = spark.read.parquet(clean_path), 1
    else:
        if stages.stage_has_rows(spark, T.table_path(tables_dir, T.INCIDENT_RECORDS)):
            chosen, source = cleaning.clean_incidents(records(spark, tables_dir)), 2
        elif stages.stage_has_rows(spark, T.table_path(tables_dir, T.BULK_EXPORT_ROWS)):
            chosen, source = cleaning.clean_like_dashboard(T.bulk_export_rows(spark, tables_dir), "case_number"), 3
        else:
            return spark.createDataFrame([], SOURCE_SCHEMA)
    return chosen.select(*SOURCE_COLUMNS, F.lit(source).alias("source"))
