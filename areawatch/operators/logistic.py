"""Logistic high-risk model: fixed-step gradient descent, L-BFGS, scoring, metrics.

Gradient descent takes exactly ``steps`` full-batch steps with no intercept.
Each step is one distributed pass: every partition holds its training rows as
a cached NumPy block and returns its partial gradient, which ``treeAggregate``
sums; only the weights (at most nine numbers a model) travel between the
Spark driver and the executors.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areawatch.constants import EPS

ROWS_PER_BLOCK = 100_000


def _blocks(rows: Iterator, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    data = list(rows)
    models = np.asarray([d[0] for d in data])
    x = np.asarray([d[1] for d in data], dtype=np.float64).reshape(-1, width)
    y = np.asarray([d[2] for d in data], dtype=np.float64)
    for model in np.unique(models):
        mine = models == model
        yield int(model), x[mine], y[mine]


def _sigmoid(t: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-t))


def fit_gradient_descent(train: DataFrame, features: list[str], label: str = "high_risk",
                         steps: int = 500, rate: float = 0.1) -> np.ndarray:
    """Weights after ``steps`` steps of w -= rate * mean(x * (sigmoid(x.w) - y)) from zero."""
    fitted = fit_gradient_descents(train.withColumn("_model", F.lit(0)), features, "_model", label, steps, rate)
    return fitted.get(0, np.zeros(len(features)))


def fit_gradient_descents(train: DataFrame, features: list[str], model: str, label: str = "high_risk",
                          steps: int = 500, rate: float = 0.1) -> dict[int, np.ndarray]:
    """The weights of each value of the integer column ``model``, fitted to its own rows.

    All models take their steps together, so many cost as many passes as one.
    """
    width = len(features)
    sc = train.sparkSession.sparkContext
    rows = train.select(F.col(model).alias("model"), F.array(*[F.col(f).cast("double") for f in features]).alias("x"),
                        F.col(label).cast("double").alias("y"))
    # One block per ROWS_PER_BLOCK training rows, at most one per core: a small
    # training set then costs one task per step instead of one per partition.
    parts = max(1, min(sc.defaultParallelism, -(-rows.count() // ROWS_PER_BLOCK)))
    blocks = rows.repartition(parts).rdd.mapPartitions(lambda it: _blocks(it, width)).cache()
    try:
        sizes = blocks.map(lambda b: (b[0], len(b[2]))).reduceByKey(lambda a, b: a + b).collectAsMap()
        place = {m: k for k, m in enumerate(sorted(sizes))}
        n = np.array([[sizes[m]] for m in place], dtype=np.float64).reshape(-1, 1)
        w = np.zeros((len(place), width))
        for _ in range(steps if place else 0):
            def grad(acc, block, w=w):
                m, x, y = block
                out = acc.copy()
                out[place[m]] += x.T @ (_sigmoid(x @ w[place[m]]) - y)
                return out

            w = w - rate * blocks.treeAggregate(np.zeros_like(w), grad, lambda a, b: a + b) / n
        return {m: w[k] for m, k in place.items()}
    finally:
        blocks.unpersist()


def fit_lbfgs(train: DataFrame, features: list[str], label: str = "high_risk") -> np.ndarray:
    """Weights minimising the mean log-loss (no intercept, no penalty), solved to convergence."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=features, outputCol="_features").transform(train)
    model = LogisticRegression(
        featuresCol="_features", labelCol=label, fitIntercept=False, regParam=0.0,
        standardization=False, maxIter=10_000, tol=1e-15,
    ).fit(vec.select("_features", F.col(label).cast("double").alias(label)))
    return np.asarray(model.coefficients.toArray())


def weights_table(spark, features: list[str], w: np.ndarray) -> DataFrame:
    """(feature, position, weight) rows of a fitted weight vector."""
    return spark.createDataFrame(
        [(f, i + 1, float(v)) for i, (f, v) in enumerate(zip(features, w))],
        "feature string, position int, weight double",
    )


def linear_score(features: list[str], w: np.ndarray):
    """x . w as a column expression."""
    terms = [F.col(f) * F.lit(float(v)) for f, v in zip(features, w)]
    out = F.lit(0.0)
    for t in terms:
        out = out + t
    return out


def probability(features: list[str], w: np.ndarray):
    """1 / (1 + exp(-x . w)); a very negative x . w gives 0, not an error."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_score(features, w)))


def predict(scored_rows: DataFrame, features: list[str], w: np.ndarray) -> DataFrame:
    """Adds probability and predicted class (1 at 0.5 or above)."""
    p = probability(features, w)
    return scored_rows.withColumn("probability", p).withColumn(
        "predicted", (F.col("probability") >= 0.5).cast("int"))


def classification_metrics(predictions: DataFrame, label: str = "high_risk", by: tuple[str, ...] = ()) -> DataFrame:
    """Accuracy and positive-class precision, recall and F1 of predictions, for each value of ``by`` if given."""
    pred, y = F.col("predicted"), F.col(label)
    agg = predictions.groupBy(*by).agg(
        F.count("*").alias("test_rows"),
        F.count_if(pred == y).alias("_ok"),
        F.count_if((pred == 1) & (y == 1)).alias("_tp"),
        F.count_if((pred == 1) & (y == 0)).alias("_fp"),
        F.count_if((pred == 0) & (y == 1)).alias("_fn"),
    )
    eps = F.lit(EPS)
    precision = F.col("_tp") / (F.col("_tp") + F.col("_fp") + eps)
    recall = F.col("_tp") / (F.col("_tp") + F.col("_fn") + eps)
    return agg.select(
        *by,
        (F.col("_ok") / F.col("test_rows")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        (F.lit(2.0) * precision * recall / (precision + recall + eps)).alias("f1"),
        "test_rows",
    )
