"""Lasting changes and forecasts of each area's monthly counts.

Every area's counts form one short series, a number for each month of the table.
Series are laid out with Spark and worked on one by one in the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = np.arange(10) / 10


def monthly_series(monthly: DataFrame) -> DataFrame:
    """One row per area: first_month of the table, and its counts from there to the last month, 0 where absent.

    ``monthly`` has one row per area and month and is read three times, so store it before.
    """
    first, last = (monthly.agg(f("month_start")).scalar() for f in (F.min, F.max))
    counts = F.map_from_entries(F.collect_list(F.struct("month_start", "incident_count")))
    months = F.sequence(first, last, F.expr("interval 1 month"))
    areas = monthly.groupBy("community_area").agg(counts.alias("by_month")).withColumns({"first_month": first, "months": months})
    return areas.select("community_area", "first_month",
                        F.transform("months", lambda m: F.coalesce(F.try_element_at("by_month", m), F.lit(0))).alias("counts"))


def per_area(series: DataFrame, work: Callable[[np.ndarray], list[tuple]], schema: str) -> DataFrame:
    """The rows that ``work`` finds in each area's counts, with the area and first month in front."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(r.community_area, r.first_month, *found) for r in batch.itertuples() for found in work(np.asarray(r.counts, np.float64))]
            yield pd.DataFrame(rows, columns=["community_area", "first_month", *names])

    return series.mapInPandas(run, f"community_area int, first_month date, {schema}")


def level_segments(counts: np.ndarray) -> list[tuple[int, int]]:
    """Where a series is best cut into stretches of a steady level, as (start, end) with the end left out.

    The best is the least sum of -2 T ln(T / L) over all stretches (T counts in L
    months) and of 2 ln(n) for each cut: a likelihood for counts and a price that keeps
    chance out. Of equally good ways the one with the fewest cuts counts, then the earliest.
    """
    n = len(counts)
    total = np.concatenate([[0], np.cumsum(counts)])
    price = 2 * np.log(n)
    best, cuts, ends = np.zeros(n + 1), np.full(n + 1, -1), np.zeros(n, int)
    best[n] = -price
    for start in range(n - 1, -1, -1):
        held, months = total[start + 1 :] - total[start], np.arange(1, n - start + 1)
        cost = -2 * held * np.log(np.where(held > 0, held, 1) / months) * (held > 0) + price + best[start + 1 :]
        # Sums of the same parts in another order differ by rounding only.
        equal = np.flatnonzero(cost <= cost.min() + 1e-9 * max(1.0, abs(cost.min())))
        end = equal[np.argmin(cuts[start + 1 + equal])]
        best[start], cuts[start], ends[start] = cost[end], cuts[start + 1 + end] + 1, start + 1 + end
    found, start = [], 0
    while start < n:
        found.append((start, int(ends[start])))
        start = found[-1][1]
    return found


def _breaks(counts: np.ndarray) -> list[tuple]:
    rows, before = [], None
    for start, end in level_segments(counts):
        mean = float(counts[start:end].mean())
        rows.append((start, end - start, mean, None if before is None else mean - before))
        before = mean
    return rows


def trend_breaks(monthly: DataFrame) -> DataFrame:
    """Each area's months cut where the level of its incidents changed lastingly.

    Returns community_area, segment_start, segment_end, months, mean_count and
    change against the segment before (null for the first). ``monthly`` is stored.
    """
    found = per_area(monthly_series(monthly), _breaks, "start int, months int, mean_count double, change double")
    return found.select(
        "community_area", F.add_months("first_month", F.col("start")).alias("segment_start"),
        F.add_months("first_month", F.col("start") + F.col("months") - 1).alias("segment_end"), "months", "mean_count", "change")


def smooth(counts: np.ndarray, level_steps: np.ndarray, season_steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Level and season after each month from the twelfth on, and the sum of squared errors, for every pair of steps."""
    first = counts[:12].mean()
    level = np.full(len(level_steps), first)
    season = np.tile(counts[:12] - first, (len(level_steps), 1))
    levels, seasons, squares = [level], [season], np.zeros(len(level_steps))
    for month in range(12, len(counts)):
        error = counts[month] - level - season[:, month % 12]
        level, season = level + level_steps * error, season.copy()
        season[:, month % 12] += season_steps * error
        squares += error * error
        levels.append(level)
        seasons.append(season)
    return np.array(levels), np.array(seasons), squares


def _forecast(counts: np.ndarray) -> list[tuple]:
    n = len(counts)
    if n < 24:
        return []
    pairs = np.array([(a, b) for a in STEPS for b in STEPS]).T
    squares = smooth(counts, *pairs)[2]
    chosen = pairs[:, [np.flatnonzero(squares <= squares.min() * (1 + 1e-12))[0]]]
    levels, seasons, _ = smooth(counts, *chosen)
    rows = []
    for horizon in range(1, 13):
        after = np.arange(11, n)
        made = np.maximum(levels[:, 0] + seasons[after - 11, 0, (after + horizon) % 12], 0)
        known = after + horizon < n
        error = float(np.sqrt(np.mean((made[known] - counts[after[known] + horizon]) ** 2)))
        expected = float(made[-1])
        rows.append((n - 1 + horizon, horizon, expected, error, max(0.0, expected - 1.96 * error), expected + 1.96 * error))
    return rows


def area_forecast(monthly: DataFrame) -> DataFrame:
    """Each area's incidents for the next twelve months, by exponential smoothing of a level and a season.

    How fast level and season follow is chosen for each area by its own past. The
    bounds come from how far forecasts of the same reach were off. Tables of less than
    24 months give no rows. ``monthly`` is stored.
    """
    found = per_area(monthly_series(monthly), _forecast,
                     "month int, horizon int, forecast double, typical_error double, lower double, upper double")
    return found.select("community_area", "horizon", F.add_months("first_month", F.col("month")).alias("month_start"),
                        "forecast", "typical_error", "lower", "upper")
