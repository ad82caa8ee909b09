"""Approximate aggregates with bounded error, built on mergeable sketches.

Both sketches are built per partition and merged after the shuffle, so their
memory per group is fixed whatever the number of incidents.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areawatch.operators.summaries import grid_cells

# HLL register count 2^14: relative standard error about 1.04 / 128 = 0.8%.
HLL_LG_K = 14


def approx_distinct_ids_by_area_month(clean: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-null ids of flagged incidents per area and month.

    A DataSketches HLL sketch per group: exact for small groups (coupon
    list mode), about 0.8% relative standard error for large ones.
    """
    flagged = clean.where(F.col("gun_related") & F.col("community_area").isNotNull())
    groups = flagged.groupBy("community_area", "month_start").agg(
        F.hll_sketch_agg("id", lg_k).alias("_sketch"),
    )
    est = F.round(F.hll_sketch_estimate("_sketch")).cast("bigint")
    return groups.select(
        "community_area", "month_start",
        F.coalesce(est, F.lit(0)).cast("bigint").alias("approx_ids"),
    )


def approx_top_hotspot_cells(flagged: DataFrame, n: int = 20, cell: float = 0.01,
                             max_error_share: float = 0.001) -> DataFrame:
    """Estimated ``n`` densest grid cells with counts, from a frequent-items sketch.

    A sketch tracking M items has count error at most about 3.5 / M of the
    points, so M is sized from ``max_error_share``.
    """
    tracked = 1 << max(10, math.ceil(math.log2(3.5 / max_error_share)))
    pts = grid_cells(flagged.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()), cell)
    keyed = pts.select(F.concat_ws(":", "lat_cell", "lon_cell").alias("_cell"))
    top = keyed.agg(F.expr(f"approx_top_k(_cell, {int(n)}, {tracked})").alias("_top"))
    items = top.select(F.explode("_top").alias("t")).select(
        F.split(F.col("t.item"), ":").alias("_p"), F.col("t.count").cast("bigint").alias("approx_count"))
    return items.select(
        F.col("_p")[0].cast("bigint").alias("lat_cell"),
        F.col("_p")[1].cast("bigint").alias("lon_cell"),
        "approx_count",
    )
