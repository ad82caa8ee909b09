"""The area-month panel: gun-related counts per area and month with indicators.

The heavy step is one hash aggregation of the clean incidents on
(community_area, month_start); partial aggregation before the shuffle means a
busy area costs one partial row per input partition, not its raw rows. The
result is bounded by areas x months, so the indicator join and the z-score
statistics that follow run on a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areawatch.constants import EPS, INDICATORS
from areawatch.functions.text import is_homicide, is_injury
from areawatch.session import broadcast_if_small

KEYS = ("community_area", "month_start")
COUNT_COLUMNS = ("incident_count", "arrests", "domestic", "fatalities", "injuries")


def monthly_area_metrics(clean: DataFrame) -> DataFrame:
    """Per area and month: incidents (non-null ids), arrests, domestic, deaths, injuries.

    Only gun-related rows with an area count. Flags count where true, so an
    all-null group gives 0. Months without rows are absent.
    """
    flagged = clean.where(F.col("gun_related") & F.col("community_area").isNotNull())
    return flagged.groupBy(*KEYS).agg(
        F.count("id").alias("incident_count"),
        F.count_if(F.col("arrest")).alias("arrests"),
        F.count_if(F.col("domestic")).alias("domestic"),
        F.count_if(is_homicide()).alias("fatalities"),
        F.count_if(is_injury()).alias("injuries"),
    )


def indicator_columns(indicators: DataFrame) -> list[str]:
    """The known indicators present in an indicator table, in panel order."""
    return [c for c in INDICATORS if c in indicators.columns]


def join_indicators(monthly: DataFrame, indicators: DataFrame) -> DataFrame:
    """Left join of the monthly counts to the per-area indicators.

    Unmatched areas keep their rows with null indicators; an area with k
    indicator lines yields k rows. The indicator table has one line per area,
    so it is broadcast after a row count confirms it is small.
    """
    extra = [c for c in indicators.columns if c not in ("community_area", *INDICATORS)]
    dim = indicators.select("community_area", *extra, *indicator_columns(indicators))
    joined = monthly.join(broadcast_if_small(dim), "community_area", "left")
    return joined.select(*KEYS, *COUNT_COLUMNS, *extra, *indicator_columns(indicators))


def join_indicators_in_force(monthly: DataFrame, editions: DataFrame) -> DataFrame:
    """Joins each area-month to the indicator edition in force on the first day of its month.

    ``editions`` holds indicator rows with ``effective_from``, the date from which
    their edition counts. Months and editions are lined up by date, and every month
    takes the last edition up to it; this list has one row per month or edition.
    Then area-months meet their edition's row for the area by an ordinary join. An
    area that the edition lacks keeps its row with null indicators, and so do months
    before the first edition; older editions are not consulted.
    """
    starts = editions.select(F.col("effective_from").cast("date").alias("day")).where("day is not null").distinct()
    days = starts.withColumn("in_force_from", F.col("day")).unionByName(
        monthly.select(F.col("month_start").alias("day")).distinct(), allowMissingColumns=True)
    latest = F.max("in_force_from").over(Window.orderBy("day"))
    in_force = days.select(F.col("day").alias("month_start"), latest.alias("in_force_from")).distinct()
    dated = monthly.join(broadcast_if_small(in_force), "month_start", "left")
    lines = editions.select("community_area", F.col("effective_from").cast("date").alias("in_force_from"), *indicator_columns(editions))
    return dated.join(broadcast_if_small(lines), ["community_area", "in_force_from"], "left").select(
        "community_area", "month_start", "incident_count", "in_force_from", *indicator_columns(editions))


def indicator_zscores(joined: DataFrame) -> DataFrame:
    """n, mean and sample deviation of each indicator over the joined panel.

    Areas weigh by their number of panel rows. The deviation is null below two
    values, the mean null without values.
    """
    cols = [c for c in INDICATORS if c in joined.columns]
    aggs = []
    for c in cols:
        aggs += [
            F.count(c).alias(f"n__{c}"),
            F.avg(c).alias(f"mean__{c}"),
            F.stddev_samp(c).alias(f"sd__{c}"),
        ]
    if not cols:
        return joined.sparkSession.createDataFrame([], "indicator string, n bigint, mean double, stddev double")
    one = joined.agg(*aggs)
    stack = ", ".join(f"'{c}', `n__{c}`, `mean__{c}`, `sd__{c}`" for c in cols)
    return one.select(F.expr(f"stack({len(cols)}, {stack}) as (indicator, n, mean, stddev)"))


def add_zscores(joined: DataFrame) -> DataFrame:
    """Adds z_<indicator> = (value - mean) / (sample sd + EPS) for each indicator present.

    The statistics are scalar subqueries over the same (small) panel, so the
    plan has no cross join and nothing passes through the Spark driver.
    """
    cols = [c for c in INDICATORS if c in joined.columns]
    if not cols:
        return joined
    zs = {}
    for c in cols:
        mean = joined.agg(F.avg(c)).scalar()
        sd = joined.agg(F.stddev_samp(c)).scalar()
        zs[f"z_{c}"] = ((F.col(c) - mean) / (sd + F.lit(EPS))).cast("double")
    return joined.withColumns(zs)


def area_month_panel(clean: DataFrame, indicators: DataFrame) -> DataFrame:
    """Monthly counts joined to indicators, with indicator z-scores: the flagship panel."""
    return add_zscores(join_indicators(monthly_area_metrics(clean), indicators))
