"""Figures of the final report and the report document built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areawatch.operators import summaries


def report_figures(spark: SparkSession, flagged: DataFrame, ranking: DataFrame, metrics: DataFrame,
                   forest_accuracy: DataFrame) -> DataFrame:
    """One row: incident summary, six-month trend, five riskiest areas, both models' metrics."""
    trend = summaries.recent_trend(summaries.monthly_trend(flagged))
    trend_arr = trend.agg(F.sort_array(F.collect_list(F.struct("month_start", "count"))).alias("a"))
    top = ranking.orderBy("rank").limit(5)
    top_arr = top.agg(F.sort_array(F.collect_list(F.struct("rank", "community_area", "risk_score",
                                                           "incident_count"))).alias("a"))
    top_arr = top_arr.select(F.transform("a", lambda x: F.struct(
        x["community_area"].alias("community_area"), x["risk_score"].alias("risk_score"),
        x["incident_count"].alias("incident_count"))).alias("a"))
    summary = summaries.incident_summary(flagged)
    return summary.select(
        "total_incidents", "arrests", "domestic", "latest_month",
        trend_arr.select("a").scalar().alias("recent_trend"),
        top_arr.select("a").scalar().alias("top_areas"),
        metrics.select(F.col("accuracy").cast("double")).scalar().alias("lr_accuracy"),
        metrics.select(F.col("precision").cast("double")).scalar().alias("lr_precision"),
        metrics.select(F.col("recall").cast("double")).scalar().alias("lr_recall"),
        metrics.select(F.col("f1").cast("double")).scalar().alias("lr_f1"),
        forest_accuracy.select(F.col("accuracy").cast("double")).scalar().alias("rf_accuracy"),
    )


def report_text(figures: DataFrame) -> DataFrame:
    """The Markdown report document as one text row."""
    trend_lines = F.array_join(F.transform(
        "recent_trend", lambda x: F.format_string("| %s | %d |", F.date_format(x["month_start"], "yyyy-MM"),
                                                   x["count"])), "\n")
    area_lines = F.array_join(F.transform(
        "top_areas", lambda x: F.format_string("| %d | %.4f | %d |", x["community_area"], x["risk_score"],
                                               x["incident_count"])), "\n")
    text = F.concat_ws(
        "\n",
        F.lit("# Gun-related incident report"),
        F.lit(""),
        F.format_string("Incidents: %d; with arrest: %d; domestic: %d; latest month: %s.",
                        "total_incidents", "arrests", "domestic", F.date_format("latest_month", "yyyy-MM")),
        F.lit(""), F.lit("## Recent trend"), F.lit(""), F.lit("| month | incidents |"), F.lit("| --- | --- |"),
        trend_lines,
        F.lit(""), F.lit("## Highest-risk areas"), F.lit(""), F.lit("| area | risk | incidents |"),
        F.lit("| --- | --- | --- |"), area_lines,
        F.lit(""), F.lit("## Models"), F.lit(""),
        F.format_string("Logistic: accuracy %.3f, precision %.3f, recall %.3f, F1 %.3f.",
                        "lr_accuracy", "lr_precision", "lr_recall", "lr_f1"),
        F.format_string("Random forest: accuracy %.3f.", "rf_accuracy"),
    )
    return figures.select(text.alias("value"))


def write_report(figures: DataFrame, path: str) -> None:
    """Stores the figures (Parquet) and the Markdown document (text) under ``path``."""
    figures.write.mode("overwrite").parquet(f"{path}/figures")
    stored = figures.sparkSession.read.parquet(f"{path}/figures")
    report_text(stored).coalesce(1).write.mode("overwrite").text(f"{path}/document")
