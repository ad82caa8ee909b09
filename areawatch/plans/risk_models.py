"""Risk models over the area-month panel: logistic regression and random forest.

The panel is small (areas x months), but every step is still a distributed
DataFrame operation; the Spark driver only holds model-sized values (feature means
and deviations, weights) and the MLlib forest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areawatch.constants import EPS, SEED
from areawatch.operators import features as feat
from areawatch.operators import calibration, logistic
from areawatch.operators.filters import latest_row_per_area
from areawatch.operators.risk import ranked
from areawatch.session import cut_lineage


@dataclass
class LogisticFit:
    """A fitted logistic model with the data it was fitted and tested on."""

    features: list[str]
    stats: list[tuple[str, float, float]]
    weights: np.ndarray
    split: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("split") == "test")


def split_features(panel: DataFrame, stratified: bool = False) -> DataFrame:
    """Feature rows with their train/test split, materialized once for reuse."""
    rows = feat.feature_table(panel)
    split = feat.split_stratified(rows) if stratified else feat.split_random(rows)
    return cut_lineage(split)


def training_stats(split: DataFrame, features: list[str]) -> list[tuple[str, float, float]]:
    """(feature, mean, population sd) over the training rows."""
    rows = feat.standardize_features(split.where(F.col("split") == "train"), features).orderBy("position").collect()
    return [(r.feature, float(r.mean or 0.0), float(r.std or 0.0)) for r in rows]


def fit_logistic(panel: DataFrame, solver: str = "gd", steps: int = 500, rate: float = 0.1) -> LogisticFit:
    """Split, scale and fit the logistic model; ``solver`` is 'gd' (fixed steps) or 'lbfgs'."""
    names = feat.feature_names(panel)
    split = split_features(panel)
    stats = training_stats(split, names)
    train = feat.scaled(split.where(F.col("split") == "train"), stats)
    if solver == "gd":
        w = logistic.fit_gradient_descent(train, names, steps=steps, rate=rate)
    elif solver == "lbfgs":
        w = logistic.fit_lbfgs(train, names)
    else:
        raise ValueError(f"unknown solver {solver!r}")
    return LogisticFit(names, stats, w, split)


def logistic_predictions(fit: LogisticFit) -> DataFrame:
    """Probability and predicted class of each test row."""
    test = feat.scaled(fit.test, fit.stats)
    return logistic.predict(test, fit.features, fit.weights).select(
        "community_area", "month_start", "probability", "predicted", "high_risk")


def logistic_ranking(panel: DataFrame, fit: LogisticFit, lags: str = "zero") -> DataFrame:
    """Each area's latest row scored by the model, ranked by descending risk.

    ``lags='zero'`` rebuilds features on the one-row-per-area set, so both lags
    are 0 and scores depend only on the indicators; ``'history'`` keeps each
    latest row's real lags.
    """
    if lags == "zero":
        latest = latest_row_per_area(panel)
        rows = feat.feature_table(latest, lags="zero").join(
            latest.select("community_area", "month_start", "incident_count"), ["community_area", "month_start"])
    else:
        rows = latest_row_per_area(
            feat.feature_table(panel, lags="history").join(
                panel.select("community_area", "month_start", "incident_count").dropDuplicates(
                    ["community_area", "month_start"]),
                ["community_area", "month_start"]))
    scored = feat.scaled(rows, fit.stats).withColumn("risk_score", logistic.probability(fit.features, fit.weights))
    return ranked(scored.select("community_area", "risk_score", "incident_count"), "risk_score")


def yearly_backtest(panel: DataFrame, steps: int = 500, rate: float = 0.1) -> DataFrame:
    """How well the logistic model foresees each year when it knows only the years before.

    For every calendar year but the first, label threshold, feature scale and
    weights come from the rows of all earlier years; the year's own rows test
    them. Accuracy, precision, recall and f1 are null where all earlier rows have
    the same label. A panel of one year or none gives no rows.
    """
    names = feat.feature_names(panel)
    rows = cut_lineage(feat.feature_table(panel, keep=("incident_count",)).drop("high_risk").withColumn("year", F.year("month_start")))
    years = sorted(r.year for r in rows.select("year").distinct().collect())
    tested = F.array(*map(F.lit, years[1:])).cast("array<int>")
    rows = rows.withColumn("test_year", F.explode(F.filter(tested, lambda y: y >= F.col("year"))))
    known = rows.where("year < test_year").groupBy("test_year").agg(
        F.count("*").alias("train_rows"),
        F.percentile(F.col("incident_count").cast("double"), F.lit(0.75)).alias("threshold"),
        F.min("incident_count").alias("least"),
        *(F.struct(F.avg(f).alias("mean"), F.stddev_pop(f).alias("sd")).alias(f"{f}_scale") for f in names))
    known = cut_lineage(known)
    # One row per calendar year: small enough for a broadcast at any size of the feed.
    labelled = rows.join(F.broadcast(known), "test_year").withColumns({
        **{f: (F.col(f) - F.col(f"{f}_scale.mean")) / (F.col(f"{f}_scale.sd") + F.lit(EPS)) for f in names},
        "high_risk": (F.col("incident_count") >= F.col("threshold")).cast("int")})
    weights = logistic.fit_gradient_descents(labelled.where("year < test_year"), names, "test_year", steps=steps, rate=rate)
    scored = None
    for year, w in weights.items():
        tests = logistic.predict(labelled.where((F.col("year") == year) & (F.col("test_year") == year)), names, w)
        scored = tests if scored is None else scored.unionByName(tests)
    if scored is None:
        scored = labelled.withColumn("predicted", F.lit(0))
    risky = scored.groupBy("test_year").agg(F.sum("high_risk").alias("high_risk_rows"))
    found = logistic.classification_metrics(scored, by=("test_year",)).join(risky, "test_year").join(known, "test_year")
    return found.select(
        "test_year", "train_rows", "test_rows", "threshold", "high_risk_rows",
        *(F.when(F.col("least") < F.col("threshold"), F.col(c)).alias(c) for c in ("accuracy", "precision", "recall", "f1")))


def calibrated_risks(fit: LogisticFit) -> DataFrame:
    """The model's probability and calibrated risk of each test row, both rounded to nine decimals."""
    scored = logistic.predict(feat.scaled(fit.split, fit.stats), fit.features, fit.weights).select(
        "community_area", "month_start", "split", "high_risk", F.round("probability", 9).alias("probability"))
    steps = calibration.fit_calibration(scored.where(F.col("split") == "train"))
    return calibration.calibrated(scored.where(F.col("split") == "test").drop("split"), steps)


# ---------------------------------------------------------------- forest

class SingleClassError(ValueError):
    """The label to learn has one class only."""


@dataclass
class ForestFit:
    """A fitted MLlib forest with its stratified split; without a model, every row has the class ``only``."""

    features: list[str]
    model: object
    split: DataFrame
    only: int | None = None


def fit_forest(panel: DataFrame, num_trees: int = 200, max_depth: int = 30, seed: int = SEED) -> ForestFit:
    """Random forest on unscaled features of the stratified training rows.

    MLlib's depth limit is 30, the deepest it allows; trees stop earlier once
    their leaves are pure. A label with one class in all rows raises SingleClassError. If only
    the training rows have one class, as when the other has a single row, that class is the model.
    """
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    names = feat.feature_names(panel)
    split = split_features(panel, stratified=True)
    train = split.where(F.col("split") == "train")
    if split.select("high_risk").distinct().count() < 2:
        raise SingleClassError("the high_risk label has a single class; a forest cannot be trained")
    classes = [r.high_risk for r in train.select("high_risk").distinct().collect()]
    if len(classes) == 1:
        return ForestFit(names, None, split, classes[0])
    vec = VectorAssembler(inputCols=names, outputCol="_features").transform(train)
    model = RandomForestClassifier(
        featuresCol="_features", labelCol="high_risk", numTrees=num_trees, maxDepth=max_depth,
        featureSubsetStrategy="sqrt", seed=seed, maxMemoryInMB=1024, cacheNodeIds=True,
    ).fit(vec.select("_features", F.col("high_risk").cast("double").alias("high_risk")))
    return ForestFit(names, model, split)


def forest_probability(fit: ForestFit, rows: DataFrame) -> DataFrame:
    """Adds rf_risk_score, the forest's class-1 probability of each row."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    if fit.model is None:
        return rows.withColumn("rf_risk_score", F.lit(float(fit.only)))
    vec = VectorAssembler(inputCols=fit.features, outputCol="_features").transform(rows)
    out = fit.model.transform(vec)
    return out.withColumn("rf_risk_score", vector_to_array("probability")[1]).drop(
        "_features", "rawPrediction", "probability", "prediction")


def forest_accuracy(fit: ForestFit) -> DataFrame:
    """Share of test rows whose predicted class (probability above 0.5) equals the label."""
    scored = forest_probability(fit, fit.split.where(F.col("split") == "test"))
    pred = (F.col("rf_risk_score") > 0.5).cast("int")
    return scored.agg(
        (F.count_if(pred == F.col("high_risk")) / F.count("*")).alias("accuracy"),
        F.count("*").alias("test_rows"),
    )


def forest_risk_scores(panel: DataFrame, fit: ForestFit) -> DataFrame:
    """Each area's latest row scored by the forest with both lags set to 0."""
    latest = latest_row_per_area(panel)
    rows = feat.feature_table(latest, lags="zero")
    return forest_probability(fit, rows).select("community_area", "month_start", "rf_risk_score")


def forest_accuracy_or_null(panel: DataFrame) -> DataFrame:
    """Forest test accuracy, or a null accuracy when the label has a single class.

    Reports use this so that a degenerate label does not stop the whole
    refresh; :func:`fit_forest` itself raises in that case.
    """
    try:
        return forest_accuracy(fit_forest(panel))
    except SingleClassError:
        return panel.sparkSession.createDataFrame([(None, 0)], "accuracy double, test_rows bigint")
