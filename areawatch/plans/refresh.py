"""The staged refresh: raw records to report, every stage stored.

Stages run in order and each reads the stored output of the one before, so a
stage is also a lineage cut and an interrupted refresh can resume: a stage
whose stored table exists and has rows is reused, unless an earlier stage was
rebuilt; a missing or empty stage is rebuilt and so is everything after it.
Each stage is written to its own folder and never overwrites a table that
the same step reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areawatch.operators import cleaning, logistic, panel as panel_ops, summaries
from areawatch.plans import report, risk_models
from areawatch.sources import documents, stages
from areawatch.sources import tables as T
from areawatch.operators.spatial import area_totals_with_boundaries

STAGES = ("raw", "clean", "panel", "charts", "ranking", "metrics", "report")


def _paths(root: str) -> dict[str, str]:
    return {s: f"{root.rstrip('/')}/{s}" for s in STAGES}


def _count(spark: SparkSession, path: str, fmt: str = "parquet") -> int:
    return spark.read.format(fmt).load(path).count()


def run_refresh(spark: SparkSession, tables_dir: str, stage_root: str, start=None, end=None, as_of=None,
                resume: bool = False) -> DataFrame:
    """Runs (or resumes) the refresh into ``stage_root``; returns (stage, row_count)."""
    paths = _paths(stage_root)
    rebuilt = False

    charts = ("trend", "type", "hour", "weekday", "hotspot", "area_total")
    area_map = f"{stage_root.rstrip('/')}/area_map"
    checks = {s: [paths[s]] for s in STAGES}
    checks["charts"] = [f"{paths['charts']}/{c}" for c in charts]
    checks["report"] = [f"{paths['report']}/figures"]

    def need(stage: str, fmt: str = "parquet") -> bool:
        nonlocal rebuilt
        # A single chart may rightly be empty, but all of them must be there, and so must the map.
        parts = [*checks[stage], *([area_map] if stage == "charts" else [])]
        if resume and not rebuilt and all(stages.is_stored(spark, p, fmt) for p in parts) and any(
                stages.stage_has_rows(spark, p, fmt) for p in checks[stage]):
            return False
        rebuilt = True
        return True

    if need("raw"):
        raw = cleaning.extract_incident_window(T.incident_records(spark, tables_dir), start, end, as_of,
                                               keep_fetch_time=True)
        stages.write_stage(raw, paths["raw"])
    if need("clean"):
        raw = spark.read.parquet(paths["raw"]).withColumns(
            {c: F.col(c).cast("string") for c in ("arrest", "domestic")})
        stages.write_stage(cleaning.clean_incidents(raw), paths["clean"], partition_by="month_start")
    clean = spark.read.parquet(paths["clean"])
    if need("panel"):
        ind = documents.scan_indicators(T.indicator_sheets(spark, tables_dir))
        stages.write_stage(panel_ops.area_month_panel(clean, ind), paths["panel"])
    panel = spark.read.parquet(paths["panel"])
    if need("charts"):
        charts = summaries.exploration_charts(cleaning.filter_gun_related(clean), panel)
        for name, df in charts.items():
            stages.write_stage(df, f"{paths['charts']}/{name}")
        matched = area_totals_with_boundaries(summaries.area_totals(panel), T.boundary_documents(spark, tables_dir))
        stages.write_stage(matched, area_map)
    ranking_missing = need("ranking")
    metrics_missing = need("metrics", "json")
    if ranking_missing or metrics_missing:
        fit = risk_models.fit_logistic(panel)
        metrics = logistic.classification_metrics(risk_models.logistic_predictions(fit))
        if ranking_missing:
            stages.write_stage(risk_models.logistic_ranking(panel, fit), paths["ranking"])
        if metrics_missing:
            stages.write_json_record(metrics.select("accuracy", "precision", "recall", "f1"), paths["metrics"])
    if need("report"):
        figures = report.report_figures(
            spark, cleaning.filter_gun_related(clean), spark.read.parquet(paths["ranking"]),
            spark.read.json(paths["metrics"]), risk_models.forest_accuracy_or_null(panel))
        report.write_report(figures, paths["report"])

    counts = []
    for s in STAGES:
        if s == "charts":
            n = sum(_count(spark, p) for p in checks["charts"])
        elif s == "metrics":
            n = _count(spark, paths[s], "json")
        elif s == "report":
            n = _count(spark, f"{paths[s]}/figures")
        else:
            n = _count(spark, paths[s])
        counts.append((s, n))
    return spark.createDataFrame(counts, "stage string, row_count bigint")


__all__ = ["run_refresh", "STAGES", "F"]
