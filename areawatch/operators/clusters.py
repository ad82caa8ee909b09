"""Whether areas with many incidents lie among others like them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areawatch.constants import SEED

#: Random draws per area: enough for a p-value within 0.01.
DRAWS = 20_000
DRAWS_AT_ONCE = 1_000


def share_of_draws(values: np.ndarray, size: int, least: float, seed: int) -> float:
    """The share of random draws of ``size`` different values whose sum reaches ``least``."""
    rng, reached = np.random.default_rng(seed), 0
    for _ in range(DRAWS // DRAWS_AT_ONCE):
        order = rng.random((DRAWS_AT_ONCE, len(values)))
        chosen = np.argpartition(order, size - 1, axis=1)[:, :size] if size < len(values) else np.arange(len(values))[None]
        reached += (values[chosen].sum(axis=1) >= least).sum() * DRAWS_AT_ONCE // len(chosen)
    return reached / DRAWS


def _with_p_values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for r in batch.itertuples():
            others = np.array([o["incident_count"] for o in r.all_areas if o["community_area"] != r.community_area], np.int64)
            found.append(share_of_draws(others, r.neighbours, r.neighbour_sum, SEED + r.community_area) if r.neighbours else None)
        yield batch.drop(columns=["all_areas"]).assign(p_value=pd.array(found, "Float64"))


def area_clusters(totals: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Each area's count beside the mean of its neighbours' counts, and how unusual that mean is.

    ``totals`` has one row per area (community_area, incident_count), ``neighbours``
    one per pair of areas in each direction. local_i is the product of both deviations
    from the mean over the variance: positive among areas like itself. p_value is the
    probability that as many areas, drawn at random from all others, have a mean at
    least as high. Both tables have a few rows per area.
    """
    stats = totals.agg(F.avg("incident_count").alias("m"), F.var_pop("incident_count").alias("v"))
    everything = totals.agg(F.collect_list(F.struct("community_area", "incident_count"))).scalar()
    other = totals.select(F.col("community_area").alias("neighbour"), F.col("incident_count").alias("count"))
    around = neighbours.join(other, "neighbour").groupBy("community_area").agg(
        F.count("*").cast("int").alias("neighbours"), F.sum("count").alias("neighbour_sum"))
    rows = totals.join(around, "community_area", "left").select(
        "community_area", "incident_count", F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
        F.coalesce("neighbour_sum", F.lit(0)).alias("neighbour_sum"), everything.alias("all_areas"))
    tested = rows.mapInPandas(
        _with_p_values, "community_area int, incident_count long, neighbours int, neighbour_sum long, p_value double")
    mean = F.try_divide(F.col("neighbour_sum"), F.col("neighbours"))
    middle, spread = stats.select("m").scalar(), stats.select("v").scalar()
    local = F.try_divide((F.col("incident_count") - middle) * (mean - middle), spread)
    return tested.select("community_area", "incident_count", "neighbours", mean.alias("neighbour_mean"), local.alias("local_i"), "p_value")
