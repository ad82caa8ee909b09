"""Hotspot data for web maps: a smooth density surface, and counts that get finer where points are dense.

Both use the square web map, on which the whole world is one square and every
zoom level halves the squares of the one before.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TILE_PIXELS = 512


def on_map(points: DataFrame, size: int) -> DataFrame:
    """(x, y) whole steps from the top left corner of a world map ``size`` steps wide; points off the map are left out."""
    latitude = F.radians("latitude")
    x = size * (F.col("longitude") + 180) / 360
    y = size * (1 - F.ln(F.tan(latitude) + 1 / F.cos(latitude)) / math.pi) / 2
    placed = points.where("latitude is not null and longitude is not null").select(F.floor(x).alias("x"), F.floor(y).alias("y"))
    return placed.where(F.col("x").between(0, size - 1) & F.col("y").between(0, size - 1))


def smoothed_density(points: DataFrame, zoom: int = 9, radius: int = 10, fall: float = 0.045) -> DataFrame:
    """What all points together add to each map pixel: pixel_x, pixel_y and density.

    A point adds exp(-fall * (dx^2 + dy^2)) to every pixel at most ``radius`` columns
    and rows away. Points are counted by pixel first. The weight is a product
    of a part for columns and one for rows, so the counts are spread along rows and
    then along columns, which takes 2 * (2 * radius + 1) rows a pixel and not their square.
    """
    size = TILE_PIXELS << zoom
    spread = on_map(points, size).groupBy("x", "y").agg(F.count("*").cast("double").alias("density"))
    steps = F.array(*(F.struct(F.lit(d).alias("by"), F.lit(math.exp(-fall * d * d)).alias("weight")) for d in range(-radius, radius + 1)))
    for axis, other in (("x", "y"), ("y", "x")):
        moved = spread.withColumn("step", F.explode(steps)).select(
            (F.col(axis) + F.col("step.by")).alias(axis), other, (F.col("density") * F.col("step.weight")).alias("density"))
        spread = moved.where(F.col(axis).between(0, size - 1)).groupBy("x", "y").agg(F.sum("density").alias("density"))
    return spread.select(F.col("x").alias("pixel_x"), F.col("y").alias("pixel_y"), "density")


def relative_density(surface: DataFrame) -> DataFrame:
    """Adds ``relative``, the density as a share of the largest one; ``surface`` is read twice, so store it before."""
    return surface.withColumn("relative", F.col("density") / surface.agg(F.max("density")).scalar())


def zoom_level_counts(points: DataFrame, coarse: int = 9, fine: int = 18, most: int = 100) -> DataFrame:
    """Counts in map squares that are split in four, again and again, while they hold more than ``most`` points.

    Returns zoom, tile_x, tile_y, count and split for every square that holds a
    point and is either of zoom ``coarse`` or part of a split one. Points are
    counted once in the finest squares, whose counts make up all others. A square has at
    most three neighbours in the square around it, so their sum needs no join.
    """
    finest = on_map(points, 1 << fine).groupBy("x", "y").agg(F.count("*").alias("count"))
    levels = finest.withColumn("zoom", F.explode(F.sequence(F.lit(coarse), F.lit(fine))))

    def shifted(c: str) -> Column:
        return F.expr(f"shiftright({c}, {fine} - zoom)")

    tiles = levels.groupBy("zoom", shifted("x").alias("tile_x"), shifted("y").alias("tile_y")).agg(F.sum("count").alias("count"))
    around = Window.partitionBy("zoom", F.expr("shiftright(tile_x, 1)"), F.expr("shiftright(tile_y, 1)"))
    reached = tiles.withColumn("above", F.sum("count").over(around)).where((F.col("zoom") == coarse) | (F.col("above") > most))
    return reached.select("zoom", "tile_x", "tile_y", "count", ((F.col("count") > most) & (F.col("zoom") < fine)).alias("split"))
