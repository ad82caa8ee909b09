"""Scores turned into risks that match observed frequencies, and exact measures of both."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BINS = 1000


def fit_calibration(train: DataFrame, score: str = "probability", label: str = "high_risk") -> tuple[np.ndarray, np.ndarray]:
    """Scores and the never-decreasing risks from each of them on, with the least squared error against the labels.

    Equal scores are brought together first. The result has at most two steps for every
    distinct score of the training rows.
    """
    from pyspark.ml.regression import IsotonicRegression

    rows = train.groupBy(F.col(score).alias("score")).agg(F.avg(label).alias("share"), F.count("*").cast("double").alias("rows"))
    if rows.isEmpty():
        return np.zeros(0), np.zeros(0)
    model = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="rows").fit(rows)
    return np.asarray(model.boundaries.toArray()), np.asarray(model.predictions.toArray())


def calibrated(rows: DataFrame, steps: tuple[np.ndarray, np.ndarray], score: str = "probability", decimals: int = 9) -> DataFrame:
    """Adds ``calibrated``: the risk at the largest training score not above a row's own, or the lowest risk (null without any)."""
    starts, risks = steps

    @F.pandas_udf("double")
    def risk(scores: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in scores:
            at = np.maximum(np.searchsorted(starts, some, side="right") - 1, 0)
            yield pd.Series(np.round(risks[at], decimals) if len(risks) else np.full(len(some), np.nan))

    return rows.withColumn("calibrated", F.nanvl(risk(score), F.lit(None).cast("double")))


def score_quality(rows: DataFrame, score: str, label: str = "high_risk") -> DataFrame:
    """test_rows, auc and brier of a score between 0 and 1; no row if there are none.

    auc is the share of pairs of one positive and one other row in which the positive one
    scores higher, equal scores counting half. Pairs are counted, not formed: rows are
    brought together by score, and scores by bins, whose running totals are a short table.
    """
    squares = rows.agg(F.count("*").alias("test_rows"), F.avg((F.col(score) - F.col(label)) ** 2).alias("brier")).where("test_rows > 0")
    by_score = rows.groupBy(F.col(score).alias("s")).agg(F.sum(label).alias("pos"), F.sum(1 - F.col(label)).alias("neg")).withColumn(
        "bin", F.floor(F.coalesce("s", F.lit(0.0)) * BINS))
    running = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = by_score.groupBy("bin").agg(F.sum("neg").alias("n")).select("bin", F.coalesce(F.sum("n").over(running), F.lit(0)).alias("below"))
    inside = F.coalesce(F.sum("neg").over(Window.partitionBy("bin").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # At most BINS + 1 rows: a proven bound for the broadcast.
    won = by_score.join(F.broadcast(bins), "bin").withColumn("won", F.col("pos") * (F.col("below") + inside + F.col("neg") / 2))
    pairs = F.sum("pos").cast("double") * F.sum("neg")
    auc = won.agg(F.try_divide(F.sum("won"), pairs).alias("auc"))
    return squares.select(F.lit(score).alias("score"), "test_rows", auc.scalar().alias("auc"), "brier")
