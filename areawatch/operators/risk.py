"""Count-based risk, the reduction scenario and rankings over the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areawatch.functions.numeric import safe_ratio
from areawatch.operators.filters import latest_month_slice, latest_row_per_area


def count_based_risk(panel: DataFrame) -> DataFrame:
    """Each area's latest count over the largest such count (0 counts as 1)."""
    latest = latest_row_per_area(panel).select("community_area", "month_start", "incident_count")
    m = latest.agg(F.max("incident_count")).scalar()
    return latest.withColumn("risk_score", safe_ratio(F.col("incident_count").cast("double"), m.cast("double")))


def reduction_scenario(panel: DataFrame, pct: float | None = 0) -> DataFrame:
    """Latest-month incidents cut by ``pct`` percent and their relative risk."""
    pct = 0 if pct is None else pct
    rows = latest_month_slice(panel).select("community_area", "month_start", "incident_count")
    adjusted = rows.withColumn(
        "adjusted_incidents", F.col("incident_count") * (F.lit(1.0) - F.lit(float(pct)) / F.lit(100.0))
    )
    m = adjusted.agg(F.max("adjusted_incidents")).scalar()
    return adjusted.withColumn("adjusted_risk", safe_ratio(F.col("adjusted_incidents"), m))


def ranked(df: DataFrame, score: str, n: int | None = None, nulls_last: bool = False) -> DataFrame:
    """Adds rank by ``score`` descending, ties by area; keeps the top ``n`` if given.

    The ranking is over one row per area, a table bounded by the number of
    areas; with ``n`` the sort is a top-k that keeps ``n`` rows per partition.
    """
    order = [F.desc_nulls_last(score) if nulls_last else F.desc(score), F.asc("community_area")]
    if n is not None:
        df = df.orderBy(*order).limit(n)
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_risk_areas(ranking: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest-scoring areas of a ranking."""
    return ranked(ranking.select("community_area", "risk_score", "incident_count"), "risk_score", n)


def attach_forest_scores(panel: DataFrame, scores: DataFrame) -> DataFrame:
    """Writes a score table onto the panel by area and month, replacing any old score."""
    base = panel.drop("rf_risk_score") if "rf_risk_score" in panel.columns else panel
    s = scores.select("community_area", "month_start", "rf_risk_score")
    return base.join(s, ["community_area", "month_start"], "left")


def forest_ranking(scored_panel: DataFrame) -> DataFrame:
    """Rows of the latest month by forest score, unscored areas last."""
    rows = latest_month_slice(scored_panel).select("community_area", "month_start", "rf_risk_score")
    return ranked(rows, "rf_risk_score", nulls_last=True)

