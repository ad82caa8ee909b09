"""The logistic model against plain NumPy steps, and the laws of the train/test splits."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from areawatch.operators import cleaning, features, logistic, risk
from areawatch.plans import jobs, risk_models
from areawatch.session import run_folder
from areawatch.sources import stages


def test_gradient_descent_equals_numpy_steps(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 3))
    y = (x @ [1.0, -2.0, 0.5] + rng.normal(size=300) > 0).astype(float)
    w = np.zeros(3)
    for _ in range(40):
        w -= 0.1 * x.T @ (1 / (1 + np.exp(-x @ w)) - y) / len(y)
    train = spark.createDataFrame([(*map(float, r), int(t)) for r, t in zip(x, y)], "a double, b double, c double, high_risk int")
    assert np.allclose(logistic.fit_gradient_descent(train, ["a", "b", "c"], steps=40, rate=0.1), w)


def test_splits_hold_three_quarters_and_keep_the_label_share(spark):
    panel = jobs.stored_panel(spark, data_dir("sf0.01"))
    rows = features.feature_table(panel)
    total = rows.count()
    for split in (features.split_random(rows), features.split_stratified(rows)):
        counts = {r["split"]: r for r in split.groupBy("split").agg(F.count("*").alias("n"), F.avg("high_risk").alias("share")).collect()}
        assert counts["train"].n + counts["test"].n == total
        assert abs(counts["train"].n / total - 0.75) < 0.01
    assert abs(counts["train"].share - counts["test"].share) < 0.01


def test_row_cap_within_and_between_days(spark):
    records = jobs.records(spark, data_dir("sf0.001"))
    every = sorted(map(tuple, cleaning.parse_event_time(records).select("date", "id", "fetched_at").collect()),
                   key=lambda r: (r[0], r[1] is None, r[1] or "", r[2]))
    for n in (0, 1, 137, len(every), len(every) + 1):
        got = cleaning.cap_rows(records, n).select("date", "id", "fetched_at").collect()
        assert sorted(map(tuple, got), key=lambda r: (r[0], r[1] is None, r[1] or "", r[2])) == every[:n]


def test_yearly_backtest_equals_numpy(spark):
    panel = jobs.stored_panel(spark, data_dir("sf0.01"))
    names = features.feature_names(panel)
    rows = features.feature_table(panel, keep=("incident_count",)).toPandas()
    year = rows["month_start"].map(lambda d: d.year).to_numpy()
    got = {r.test_year: r for r in risk_models.yearly_backtest(panel, steps=60).collect()}
    assert sorted(got) == sorted(set(year))[1:]
    for tested, r in got.items():
        train, test = rows[year < tested], rows[year == tested]
        threshold = np.quantile(train["incident_count"], 0.75)
        mean, sd = train[names].mean().to_numpy(), train[names].std(ddof=0).to_numpy()
        x, y = (train[names].to_numpy() - mean) / (sd + 1e-9), train["incident_count"].to_numpy() >= threshold
        w = np.zeros(len(names))
        for _ in range(60):
            w -= 0.1 * x.T @ (1 / (1 + np.exp(-x @ w)) - y) / len(y)
        risky = test["incident_count"].to_numpy() >= threshold
        hit = ((test[names].to_numpy() - mean) / (sd + 1e-9)) @ w >= 0
        assert (r.train_rows, r.test_rows, r.threshold, r.high_risk_rows) == (len(train), len(test), threshold, risky.sum())
        if y.all():
            assert r.accuracy is None and r.f1 is None
        else:
            assert np.isclose(r.accuracy, (hit == risky).mean())
            assert np.isclose(r.recall, (hit & risky).sum() / (risky.sum() + 1e-9))
            assert np.isclose(r.precision, (hit & risky).sum() / (hit.sum() + 1e-9))


def test_yearly_backtest_of_one_year_is_empty(spark):
    panel = jobs.stored_panel(spark, data_dir("sf0.001")).where("year(month_start) = 2022")
    assert risk_models.yearly_backtest(panel, steps=2).isEmpty()


@pytest.fixture(scope="module")
def small_panel(spark):
    """Two years of the stored panel, with a missing z-score."""
    rows = jobs.stored_panel(spark, data_dir("sf0.01")).where("year(month_start) >= 2023")
    z = features.z_columns(rows)[0]
    return stages_of(spark, rows.withColumn(z, F.when(F.col("community_area") != 3, F.col(z))))


def stages_of(spark, df):
    return stages.write_and_read(df, f"{run_folder(spark, 'model-test')}/panel")


def plain_features(panel) -> tuple[pd.DataFrame, list[str]]:
    names = features.feature_names(panel)
    frame = panel.toPandas().sort_values(["community_area", "month_start"], ignore_index=True)
    for k in (1, 2):
        frame[f"incident_count_lag{k}"] = frame.groupby("community_area")["incident_count"].shift(k)
    frame[names] = frame[names].fillna(0.0).astype(float)
    frame["high_risk"] = (frame["incident_count"] >= np.quantile(frame["incident_count"], 0.75)).astype(int)
    return frame, names


def plain_split(frame: pd.DataFrame, by_class: bool) -> pd.Series:
    """Rows in the order of their MD5 keys; the first three quarters train."""
    keys = [hashlib.md5(f"42|{a}|{m:%Y-%m-%d}".encode()).hexdigest() for a, m in zip(frame["community_area"], frame["month_start"])]
    split = pd.Series("test", index=frame.index)
    for _, rows in frame.assign(key=keys).groupby(frame["high_risk"] if by_class else np.zeros(len(frame))):
        n = len(rows)
        split[rows.sort_values("key").index[: n - math.ceil(n * 0.25) if by_class else math.floor(n * 0.75)]] = "train"
    return split


def test_features_splits_and_scales_equal_plain_ones(small_panel):
    frame, names = plain_features(small_panel)
    got = features.feature_table(small_panel)
    rows = got.toPandas().sort_values(["community_area", "month_start"], ignore_index=True)
    assert np.allclose(rows[names], frame[names]) and (rows["high_risk"] == frame["high_risk"]).all()
    for split, by_class in ((features.split_random(got), False), (features.split_stratified(got), True)):
        found = split.toPandas().sort_values(["community_area", "month_start"], ignore_index=True)["split"]
        assert (found == plain_split(frame, by_class)).all()
    train = frame[plain_split(frame, False) == "train"]
    stats = features.standardize_features(features.split_random(got).where("split = 'train'"), names).toPandas().sort_values("position")
    assert stats["feature"].tolist() == names
    assert np.allclose(stats["mean"], train[names].mean()) and np.allclose(stats["std"], train[names].std(ddof=0))


def test_predictions_and_rankings_equal_plain_ones(spark, small_panel):
    frame, names = plain_features(small_panel)
    train = frame[plain_split(frame, False) == "train"]
    mean, sd = train[names].mean().to_numpy(), train[names].std(ddof=0).to_numpy() + 1e-9
    x, y, w = (train[names].to_numpy() - mean) / sd, train["high_risk"].to_numpy(), np.zeros(len(names))
    for _ in range(60):
        w -= 0.1 * x.T @ (1 / (1 + np.exp(-x @ w)) - y) / len(y)
    fit = risk_models.fit_logistic(small_panel, steps=60)
    assert np.allclose(fit.weights, w)

    def chance(rows: pd.DataFrame, lags: bool = True) -> np.ndarray:
        values = rows[names].to_numpy().copy()
        values[:, -2:] *= lags
        return 1 / (1 + np.exp(-((values - mean) / sd) @ w))

    test = frame[plain_split(frame, False) == "test"].reset_index(drop=True)
    got = risk_models.logistic_predictions(fit).toPandas().sort_values(["community_area", "month_start"], ignore_index=True)
    assert np.allclose(got["probability"], chance(test)) and (got["predicted"] == (chance(test) >= 0.5)).all()
    latest = frame.groupby("community_area").tail(1)
    for lags in ("zero", "history"):
        want = latest.assign(score=chance(latest, lags == "history")).sort_values("score", ascending=False)
        ranking = risk_models.logistic_ranking(small_panel, fit, lags).orderBy("rank").toPandas()
        assert np.allclose(ranking["risk_score"], want["score"]) and set(ranking["community_area"]) == set(want["community_area"])
        assert [r.risk_score for r in risk.top_risk_areas(risk_models.logistic_ranking(small_panel, fit, lags)).collect()] == ranking["risk_score"][:5].tolist()
    converged = risk_models.fit_logistic(small_panel, solver="lbfgs").weights
    assert np.abs(x.T @ (1 / (1 + np.exp(-x @ converged)) - y)).max() / len(y) < 1e-4


def test_a_single_high_risk_row_still_trains_a_forest(small_panel):
    """All areas but one month have equal counts, so the rarer label has one row, which tests."""
    flat = small_panel.withColumn("incident_count", F.when((F.col("community_area") == 25) & (F.col("month_start") == "2023-05-01"), 1).otherwise(9).cast("long"))
    accuracy = risk_models.forest_accuracy_or_null(flat).first()
    assert accuracy.accuracy == (accuracy.test_rows - 1) / accuracy.test_rows
    assert risk_models.forest_accuracy_or_null(small_panel.withColumn("incident_count", F.lit(9).cast("long"))).first().accuracy is None
