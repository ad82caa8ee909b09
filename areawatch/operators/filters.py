"""Dashboard filters and latest-row selections over incidents and the panel."""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _date(value) -> F.Column:
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()[:10]
    return F.lit(str(value)).cast("date")


def month_window(date_from, date_to) -> tuple[F.Column, F.Column]:
    """First day of date_from's month and last day of date_to's month."""
    return F.trunc(_date(date_from), "month"), F.last_day(_date(date_to))


def filter_month_range(panel: DataFrame, date_from, date_to) -> DataFrame:
    """Panel rows whose month lies in the widened window, ends included; none if the dates are reversed."""
    lo, hi = month_window(date_from, date_to)
    return panel.where(F.col("month_start").between(lo, hi) & (_date(date_from) <= _date(date_to)))


def filter_types_areas(flagged: DataFrame, types: Sequence[str] = (), areas: Sequence[int] = ()) -> DataFrame:
    """Exact-text type and area IN-lists; an empty list means no filter."""
    out = flagged
    if types:
        out = out.where(F.col("primary_type").isin(list(types)))
    if areas:
        out = out.where(F.col("community_area").isin([int(a) for a in areas]))
    return out


def latest_month_slice(panel: DataFrame) -> DataFrame:
    """Panel rows of the table-wide latest month."""
    latest = panel.agg(F.max("month_start")).scalar()
    return panel.where(F.col("month_start") == latest)


def latest_row_per_area(panel: DataFrame) -> DataFrame:
    """Each area's most recent panel row; months may differ between areas."""
    w = Window.partitionBy("community_area").orderBy(F.desc("month_start"))
    return panel.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
