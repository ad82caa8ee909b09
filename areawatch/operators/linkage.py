"""Incidents that two sources report under different keys, found by time, place and type.

Only records close in time and place are compared. What such pairs have in common by
mere chance is seen in control pairs: the same comparison with one source moved by
whole weeks, in which no pair can be right. Expectation maximisation then learns from
the counts of each kind of agreement how right pairs agree and how many there are.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areawatch.functions.numeric import decimal_double
from areawatch.functions.time import parse_event_time
from areawatch.operators.cleaning import latest_version
from areawatch.session import run_folder
from areawatch.sources import stages

#: Farthest apart that records are compared: minutes, and degrees on either axis.
MINUTES, DEGREES = 15, 0.0015
#: Coordinates that agree up to rounding to three decimals.
ROUNDED = 0.00050001
CONTROL_WEEKS = (-2, -1, 1, 2)

#: The agreements compared, each true or false.
FIELDS = ("same_minute", "same_place", "same_type")


def bulk_cases(bulk: DataFrame) -> DataFrame:
    """The latest row of each case that has a time and a place: case_number, date, primary_type, latitude, longitude."""
    typed = bulk.select(
        "case_number", parse_event_time("date", formats=("us",)).alias("date"), "primary_type",
        decimal_double("latitude").alias("latitude"), decimal_double("longitude").alias("longitude"),
        parse_event_time("updated_on", formats=("us",)).alias("updated"))
    order = [F.col("updated").desc_nulls_last(), *(F.col(c).desc_nulls_last() for c in ("date", "primary_type", "latitude", "longitude"))]
    latest = latest_version(typed.where("case_number is not null and date is not null"), order, "case_number").drop("updated")
    return latest.where("latitude is not null and longitude is not null")


def near_pairs(incidents: DataFrame, cases: DataFrame) -> DataFrame:
    """Incidents and cases at most MINUTES and DEGREES apart, and in what they agree.

    Every incident has its place in one block of space and time, every case is
    known in all blocks that it reaches, so each pair meets once. A busy corner
    costs what happens there within half an hour, not its whole history. The cases
    are sorted, never sent whole to all workers: in their blocks they are many times
    as many rows as they are stored in.
    """
    minute = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("date")) / 60
    axes = {"t": (minute, MINUTES), "y": (F.col("latitude"), DEGREES), "x": (F.col("longitude"), DEGREES)}
    home, known = incidents, cases
    for name, (at, reach) in axes.items():
        home = home.withColumn(name, F.floor(at / (2 * reach)))
        known = known.withColumn(name, F.explode(F.sequence(F.floor((at - reach) / (2 * reach)), F.floor((at + reach) / (2 * reach)))))
    a = home.select("id", "date", "primary_type", "latitude", "longitude", *axes).alias("a")
    pairs = a.join(known.alias("b").hint("merge"), [*axes])
    apart = [F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) for c in ("latitude", "longitude")]
    late = F.abs(F.timestamp_diff("SECOND", F.col("a.date"), F.col("b.date")))
    return pairs.where((late <= 60 * MINUTES) & (F.greatest(*apart) <= DEGREES)).select(
        "id", "case_number", (late < 60).alias("same_minute"), (F.greatest(*apart) <= ROUNDED).alias("same_place"),
        F.coalesce(F.col("a.primary_type") == F.col("b.primary_type"), F.lit(False)).alias("same_type"),
        (late + F.greatest(*apart) / DEGREES).alias("apart"))


def kinds(pairs: DataFrame) -> np.ndarray:
    """How many pairs show each combination of agreements, in the order of ``COMBINATIONS``."""
    counts = {tuple(r[:3]): r["count"] for r in pairs.groupBy(*FIELDS).count().collect()}
    return np.array([counts.get(c, 0) for c in COMBINATIONS], float)


COMBINATIONS = list(itertools.product((True, False), repeat=len(FIELDS)))


def fit_agreement(found: np.ndarray, controls: np.ndarray, rounds: int = 500) -> np.ndarray:
    """The probability that a pair is right, for each combination of agreements.

    ``controls`` are counts of wrong pairs; a few made-up ones keep rare kinds possible.
    """
    agree = np.array(COMBINATIONS, float)
    by_chance = (controls @ agree + 0.2) / (controls.sum() + 1)
    wrong = np.prod(np.where(agree > 0, by_chance, 1 - by_chance), axis=1)
    share, as_right = 0.5, np.full(len(FIELDS), 0.9)
    right = np.zeros(len(found))
    for _ in range(rounds):
        likely = share * np.prod(np.where(agree > 0, as_right, 1 - as_right), axis=1)
        right = likely / (likely + (1 - share) * wrong)
        weight = found * right
        as_right = (weight @ agree + 0.9) / (weight.sum() + 1)
        share = (weight.sum() + 0.5) / (found.sum() + 1)
    return right


def match_incidents(clean: DataFrame, bulk: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of a feed incident and a bulk case that are probably the same: id, case_number and probability.

    Keys are no evidence. Every incident and every case is in one pair at most: the
    likeliest pairs are settled first, equal ones by how close they are, then by key.
    """
    spark = clean.sparkSession
    out = run_folder(spark, "match_incidents")
    incidents = stages.write_and_read(
        clean.where("id is not null and latitude is not null and longitude is not null")
        .select("id", "date", "primary_type", "latitude", "longitude"), f"{out}/incidents")
    cases = stages.write_and_read(bulk_cases(bulk), f"{out}/cases")
    pairs = stages.write_and_read(near_pairs(incidents, cases), f"{out}/pairs")
    moved = cases.withColumn("date", F.explode(F.array(*(F.col("date") + F.expr(f"interval {7 * w} days") for w in CONTROL_WEEKS))))
    right = fit_agreement(kinds(pairs), kinds(near_pairs(incidents, moved)))
    probability = F.lit(0.0)
    for combination, value in zip(COMBINATIONS, right.tolist()):
        same = F.lit(True)
        for field, agrees in zip(FIELDS, combination):
            same = same & (F.col(field) == agrees)
        probability = F.when(same, F.lit(value)).otherwise(probability)
    open_pairs = pairs.withColumn("probability", probability).where(F.col("probability") >= least).drop(*FIELDS)

    # Pairs that are the best of both their records are settled; what they leave over is looked at again.
    settled, step = None, 0
    best_first = (F.desc("probability"), "apart", "id", "case_number")
    while settled is None or not open_pairs.isEmpty():
        ranked = open_pairs.withColumns({k: F.row_number().over(Window.partitionBy(c).orderBy(*best_first)) for k, c in (("r", "id"), ("s", "case_number"))})
        best = stages.write_and_read(ranked.where("r = 1 and s = 1").select(*open_pairs.columns), f"{out}/settled-{step}")
        rest = open_pairs.join(best.select("id"), "id", "left_anti").join(best.select("case_number"), "case_number", "left_anti")
        open_pairs = stages.write_and_read(rest, f"{out}/open-{step}")
        settled, step = best if settled is None else settled.unionByName(best), step + 1
    return settled.select("id", "case_number", "probability")
