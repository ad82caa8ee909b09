"""Model inputs per area-month: label, lags, z-score features and hashed splits.

The splits rank rows by an MD5 key without a single-partition window: rows are
numbered inside each (class, key prefix) group and shifted by the running count
of the earlier prefixes, which is a table of at most 256 rows per class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areawatch.constants import EPS, INDICATORS, SEED

LAGS = ("incident_count_lag1", "incident_count_lag2")
KEY_PREFIX_CHARS = 2


def z_columns(panel: DataFrame) -> list[str]:
    """The z-score columns of a panel, in indicator order."""
    return [f"z_{c}" for c in INDICATORS if f"z_{c}" in panel.columns]


def feature_names(panel: DataFrame) -> list[str]:
    """Model features: the z-score columns present, then the two lags."""
    return z_columns(panel) + list(LAGS)


def label_threshold(panel: DataFrame, quantile: float = 0.75):
    """The exact ``quantile`` of incident_count (linear interpolation) as a scalar column."""
    return panel.select(F.percentile(F.col("incident_count").cast("double"), F.lit(quantile))).scalar()


def high_risk_label(panel: DataFrame, quantile: float = 0.75) -> DataFrame:
    """high_risk = 1 when incident_count reaches the panel's upper quartile."""
    t = label_threshold(panel, quantile)
    return panel.select(
        "community_area", "month_start", "incident_count",
        t.alias("threshold"),
        (F.col("incident_count") >= t).cast("int").alias("high_risk"),
    )


def with_lags(panel: DataFrame) -> DataFrame:
    """Adds the previous and second previous panel counts of each area (0 if none)."""
    w = Window.partitionBy("community_area").orderBy("month_start")
    return panel.withColumns({
        "incident_count_lag1": F.lag("incident_count", 1, 0).over(w).cast("bigint"),
        "incident_count_lag2": F.lag("incident_count", 2, 0).over(w).cast("bigint"),
    })


def lag_features(panel: DataFrame) -> DataFrame:
    """Panel counts with lags that step over rows, not calendar months."""
    return with_lags(panel).select("community_area", "month_start", "incident_count", *LAGS)


def feature_table(panel: DataFrame, lags: str = "history", keep: tuple[str, ...] = ()) -> DataFrame:
    """Keys, z-scores with nulls set to 0, the two lags as doubles, and the label.

    ``lags='history'`` computes lags over the panel as given; ``'zero'`` sets
    them to 0, which is what rebuilding features on a one-row-per-area set does.
    Panel columns in ``keep`` stay beside the features.
    """
    t = label_threshold(panel)
    base = with_lags(panel) if lags == "history" else panel.withColumns({c: F.lit(0) for c in LAGS})
    return base.select(
        "community_area", "month_start",
        *[F.coalesce(F.col(z).cast("double"), F.lit(0.0)).alias(z) for z in z_columns(panel)],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in LAGS],
        (F.col("incident_count") >= t).cast("int").alias("high_risk"),
        *keep,
    )


def split_key(seed: int = SEED):
    """MD5 hex of '<seed>|<area>|<yyyy-MM-dd>', the order key of the splits."""
    return F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("community_area").cast("string"),
                             F.date_format("month_start", "yyyy-MM-dd")))


def _hashed_split(rows: DataFrame, by_class: bool, test_share: float, seed: int) -> DataFrame:
    cls = F.col("high_risk") if by_class else F.lit(0)
    keyed = rows.withColumns({
        "_key": split_key(seed), "_class": cls,
    }).withColumn("_prefix", F.substring("_key", 1, KEY_PREFIX_CHARS))
    counts = keyed.groupBy("_class", "_prefix").agg(F.count("*").alias("_n"))
    running = Window.partitionBy("_class").orderBy("_prefix").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumns({
        "_offset": F.coalesce(F.sum("_n").over(running), F.lit(0)),
        "_class_n": F.sum("_n").over(Window.partitionBy("_class")),
    }).drop("_n")
    # At most 16^KEY_PREFIX_CHARS rows per class: a proven bound for the broadcast.
    ranked = keyed.join(F.broadcast(offsets), ["_class", "_prefix"])
    within = Window.partitionBy("_class", "_prefix").orderBy("_key")
    ranked = ranked.withColumn("_rank", F.col("_offset") + F.row_number().over(within))
    n = F.col("_class_n")
    if by_class:
        cutoff = n - F.ceil(n * F.lit(test_share))
    else:
        cutoff = F.floor(n * F.lit(1.0 - test_share))
    out = ranked.withColumn("split", F.when(F.col("_rank") <= cutoff, F.lit("train")).otherwise(F.lit("test")))
    return out.drop("_key", "_class", "_prefix", "_offset", "_class_n", "_rank")


def split_random(features: DataFrame, test_share: float = 0.25, seed: int = SEED) -> DataFrame:
    """Seeded split: the first floor(0.75 n) rows by MD5 key train, the rest test."""
    return _hashed_split(features, False, test_share, seed)


def split_stratified(features: DataFrame, test_share: float = 0.25, seed: int = SEED) -> DataFrame:
    """Seeded split within each label class: n_c - ceil(0.25 n_c) rows train."""
    return _hashed_split(features, True, test_share, seed)


def standardize_features(train: DataFrame, features: list[str]) -> DataFrame:
    """Training means and population deviations, one row per feature."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m__{f}"), F.stddev_pop(f).alias(f"s__{f}")]
    one = train.agg(*aggs)
    stack = ", ".join(f"'{f}', {i + 1}, `m__{f}`, `s__{f}`" for i, f in enumerate(features))
    return one.select(F.expr(f"stack({len(features)}, {stack}) as (feature, position, mean, std)")).select(
        "feature", F.col("position").cast("int").alias("position"), "mean", "std")


def scaled(df: DataFrame, stats: list[tuple[str, float, float]]) -> DataFrame:
    """Replaces each feature x by (x - mean) / (std + EPS) with the given statistics."""
    return df.withColumns({f: (F.col(f) - F.lit(m)) / F.lit(s + EPS) for f, m, s in stats})
