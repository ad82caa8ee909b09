"""Incidents that follow others close by within days.

Incidents of the same place are not paired with each other: running totals in order
of time tell how many came before each. A corner with very many incidents thus costs
a sort, not its square. Incidents of different places meet in small blocks of space
and time, where they are counted at once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8


def great_circle_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Metres between two points, given by the names of their columns in degrees."""
    up = F.sin(F.radians(F.col(lat_b) - F.col(lat_a)) / 2)
    across = F.sin(F.radians(F.col(lon_b) - F.col(lon_a)) / 2)
    square = up * up + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * across * across
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.sqrt(square), F.lit(1.0)))


def earlier_here(moments: DataFrame, days: int) -> DataFrame:
    """What came before each moment at the very same place, by running totals."""
    heard = moments.select(
        "latitude", "longitude", "date", "n", F.posexplode(F.array("period", F.col("period") + 1)).alias("later", "period"))
    until = ("over (partition by latitude, longitude, period order by date "
             "range between unbounded preceding and interval '{} 00:00:00.000001' day to second preceding)")
    before, too_early = until.format(0), until.format(days)
    return heard.select(
        "latitude", "longitude", "date", "later",
        F.expr(f"coalesce(sum(n) {before}, 0) - coalesce(sum(n) {too_early}, 0)").alias("predecessors"),
        F.expr(f"max(date) {before}").alias("last_before"),
    ).where("later = 0 and predecessors > 0").drop("later")


def cells_round(y: Column, edge: float) -> Column:
    """How many cells, about ``edge`` metres long, go round the earth in the band of latitude ``y``; next to a pole one."""
    middle = F.cos((y + 0.5) * edge / EARTH_RADIUS_M)
    return F.greatest(F.lit(1), F.floor(2 * math.pi * EARTH_RADIUS_M / edge * F.abs(middle)))


def with_home_cell(moments: DataFrame, edge: float) -> DataFrame:
    """Adds the cell in which each moment lies: ``y`` counts bands of latitude, ``x`` the cells round the earth in a band."""
    north = F.radians("latitude") * EARTH_RADIUS_M
    around = cells_round(F.col("y"), edge)
    return moments.withColumn("y", F.floor(north / edge)).withColumn("x", F.pmod(F.floor(F.col("longitude") / 360 * around), around))


def with_cells_in_reach(moments: DataFrame, edge: float, reach: float) -> DataFrame:
    """Each moment once for every cell that has places at most ``reach`` metres away, also across the date line or a pole."""
    north, turn = F.radians("latitude") * EARTH_RADIUS_M, F.col("longitude") / 360
    # Places in reach are at most this part of a turn further east or west.
    narrowest = F.greatest(F.abs(F.cos(F.radians("latitude"))) - reach / EARTH_RADIUS_M, F.lit(1e-12))
    aside = F.asin(F.least(math.sin(reach / 2 / EARTH_RADIUS_M) / narrowest, F.lit(1.0))) / math.pi
    around = cells_round(F.col("y"), edge)
    first = F.floor((turn - aside) * around)
    last = F.least(F.floor((turn + aside) * around), first + around - 1)  # once round at most
    bands = F.sequence(F.floor((north - reach) / edge), F.floor((north + reach) / edge))
    return moments.withColumn("y", F.explode(bands)).withColumn("x", F.explode(F.sequence(first, last))).withColumn("x", F.pmod("x", around))


def earlier_nearby(moments: DataFrame, days: int, metres: float) -> DataFrame:
    """What came before each moment at other places at most ``metres`` away.

    A moment is at home in one cell and known in all that it reaches. It is known in its
    own period only and looks back into the one before, because it is at home in fewer
    cells than it is known in. The totals of a period are made where the pairs meet, as all
    pairs of a moment and a period do so in its cell, and no pair is ever sent on or stored.
    """
    edge, reach = 3 * metres, 1.001 * metres + 0.01
    home = with_home_cell(moments.select(
        "latitude", "longitude", "date", F.explode(F.array("period", F.col("period") - 1)).alias("period")), edge)
    known = with_cells_in_reach(moments, edge, reach).withColumnsRenamed({c: f"from_{c}" for c in ("latitude", "longitude", "date")})
    within = F.col("from_date").between(F.col("date") - F.expr(f"interval {days} days"), F.col("date")) & (F.col("from_date") < F.col("date"))
    elsewhere = (F.col("latitude") != F.col("from_latitude")) | (F.col("longitude") != F.col("from_longitude"))
    in_band = F.abs(F.col("latitude") - F.col("from_latitude")) <= math.degrees(reach / EARTH_RADIUS_M)
    near = great_circle_m("latitude", "longitude", "from_latitude", "from_longitude") <= metres
    # In their cells the moments are several times as many rows as stored, so they are sorted, not sent whole to all workers.
    pairs = home.join(known.hint("merge"), ["x", "y", "period"]).where(within & in_band & elsewhere & near)
    return pairs.groupBy("x", "y", "period", "latitude", "longitude", "date").agg(
        F.sum("n").alias("predecessors"), F.max("from_date").alias("last_before")).drop("x", "y", "period")


def near_repeats(points: DataFrame, days: int = 14, metres: float = 400) -> DataFrame:
    """Points with earlier ones at most ``days`` before and ``metres`` away.

    ``points`` need id, community_area, date, latitude and longitude, the last
    three not null. Returns id, community_area, date, predecessors (how many) and
    last_before (the latest of them). Points of the same moment do not precede each other.
    """
    period = F.floor(F.datediff("date", F.lit("1970-01-01")) / days)
    moments = points.groupBy("latitude", "longitude", period.alias("period"), "date").agg(F.count("*").alias("n"))
    counted = earlier_here(moments, days).unionByName(earlier_nearby(moments, days, metres)).groupBy("latitude", "longitude", "date").agg(
        F.sum("predecessors").alias("predecessors"), F.max("last_before").alias("last_before"))
    return points.join(counted, ["latitude", "longitude", "date"]).select(
        "id", "community_area", "date", "predecessors", "last_before")
