"""Aggregates of flagged incidents and of the panel for charts, KPIs and reports.

All groupings here use hash aggregation with a partial step before the
shuffle, and their results are bounded by the number of months, hours, types,
areas or grid cells, never by the number of incidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_trend(flagged: DataFrame) -> DataFrame:
    """Rows per month, oldest first, including rows without id or area."""
    return flagged.groupBy("month_start").count().orderBy("month_start")


def counts_by_hour(flagged: DataFrame) -> DataFrame:
    """Rows per hour of day present."""
    return flagged.groupBy("hour").count().orderBy("hour")


def counts_by_weekday(flagged: DataFrame) -> DataFrame:
    """Rows per English weekday name present."""
    return flagged.groupBy("day_of_week").count().orderBy("day_of_week")


def area_totals(panel: DataFrame) -> DataFrame:
    """Sum of incident_count per area over the whole panel."""
    return (
        panel.groupBy("community_area")
        .agg(F.sum("incident_count").cast("bigint").alias("incident_count"))
        .orderBy("community_area")
    )


def kpi_totals(panel: DataFrame) -> DataFrame:
    """One row of panel totals and the incidents of the latest month; none if empty."""
    per_month = panel.groupBy("month_start").agg(
        F.sum("incident_count").alias("i"), F.sum("injuries").alias("j"),
        F.sum("fatalities").alias("f"), F.sum("arrests").alias("a"), F.sum("domestic").alias("d"),
    )
    one = per_month.agg(
        F.count("*").alias("_months"),
        F.sum("i").cast("bigint").alias("total_incidents"),
        F.sum("j").cast("bigint").alias("total_injuries"),
        F.sum("f").cast("bigint").alias("total_fatalities"),
        F.sum("a").cast("bigint").alias("total_arrests"),
        F.sum("d").cast("bigint").alias("total_domestic"),
        F.max_by("i", "month_start").cast("bigint").alias("last_month_incidents"),
    )
    return one.where(F.col("_months") > 0).drop("_months")


def incident_summary(flagged: DataFrame) -> DataFrame:
    """Row count, arrests, domestic cases and latest month of flagged incidents."""
    return flagged.agg(
        F.count("*").alias("total_incidents"),
        F.count_if(F.col("arrest")).alias("arrests"),
        F.count_if(F.col("domestic")).alias("domestic"),
        F.max("month_start").alias("latest_month"),
    )


def distinct_types(flagged: DataFrame) -> DataFrame:
    """Distinct non-null offence types, exact text, sorted by code point."""
    return (
        flagged.select("primary_type").where(F.col("primary_type").isNotNull())
        .distinct().orderBy("primary_type")
    )


def default_month_window(panel: DataFrame, flagged: DataFrame) -> DataFrame:
    """The last twelve panel months clamped to the data; flagged months if the panel is empty."""
    p = panel.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi")).withColumn("prio", F.lit(1))
    f = flagged.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi")).withColumn("prio", F.lit(0))
    both = p.unionByName(f).where(F.col("hi").isNotNull())
    pick = both.agg(F.max_by(F.struct("lo", "hi"), "prio").alias("w"))
    end = F.col("w.hi")
    return pick.select(
        F.greatest(F.col("w.lo"), F.add_months(end, -11)).alias("window_start"),
        end.alias("window_end"),
    )


def top_incident_types(flagged: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent offence types with count and rank (ties by type)."""
    counts = flagged.where(F.col("primary_type").isNotNull()).groupBy("primary_type").count()
    top = counts.orderBy(F.desc("count"), F.asc("primary_type")).limit(n)
    w = Window.orderBy(F.desc("count"), F.asc("primary_type"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def recent_trend(trend: DataFrame, n: int = 6) -> DataFrame:
    """The last ``n`` observed months of a monthly trend, oldest first."""
    return trend.orderBy(F.desc("month_start")).limit(n).orderBy("month_start")


def area_domain(flagged: DataFrame, panel: DataFrame) -> DataFrame:
    """Sorted distinct areas of flagged incidents and of the panel."""
    a = flagged.select("community_area").where(F.col("community_area").isNotNull())
    b = panel.select("community_area")
    return a.union(b).distinct().orderBy("community_area")


def grid_cells(points: DataFrame, cell: float = 0.01) -> DataFrame:
    """Adds lat_cell and lon_cell, floor(coordinate / cell) in double arithmetic."""
    return points.withColumns({
        "lat_cell": F.floor(F.col("latitude") / F.lit(cell)).cast("bigint"),
        "lon_cell": F.floor(F.col("longitude") / F.lit(cell)).cast("bigint"),
    })


def cell_centers(cells: DataFrame, cell: float = 0.01) -> DataFrame:
    """Adds center_lat and center_lon of each grid cell."""
    return cells.withColumns({
        "center_lat": (F.col("lat_cell") + F.lit(0.5)) * F.lit(cell),
        "center_lon": (F.col("lon_cell") + F.lit(0.5)) * F.lit(cell),
    })


def hotspot_density(flagged: DataFrame, cell: float = 0.01) -> DataFrame:
    """Point counts per grid cell of ``cell`` degrees, with cell centres."""
    pts = flagged.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    counts = grid_cells(pts, cell).groupBy("lat_cell", "lon_cell").count()
    return cell_centers(counts, cell).select("lat_cell", "lon_cell", "center_lat", "center_lon", "count")


def emerging_hotspots(counts: DataFrame, months: int = 12) -> DataFrame:
    """Grid cells ranked by how much their incidents grew from one span of months to the next.

    ``counts`` are incident counts by month and grid cell (null cells: no
    coordinates). The recent span ends with the latest month, the earlier one
    comes right before it. Cells that went quiet stay in, with a negative change.
    """
    last = counts.agg(F.max("month_start")).scalar()
    recent = F.col("month_start") > F.add_months(last, -months)
    cells = (counts.where("lat_cell is not null and lon_cell is not null")
             .where(F.col("month_start") > F.add_months(last, -2 * months))
             .groupBy("lat_cell", "lon_cell").agg(
                 F.coalesce(F.sum(F.when(recent, F.col("count"))), F.lit(0)).cast("bigint").alias("recent_count"),
                 F.coalesce(F.sum(F.when(~recent, F.col("count"))), F.lit(0)).cast("bigint").alias("earlier_count")))
    order = Window.orderBy(F.desc("change"), F.desc("recent_count"), "lat_cell", "lon_cell")
    return cells.withColumn("change", F.col("recent_count") - F.col("earlier_count")).withColumn("rank", F.row_number().over(order))


def exploration_charts(flagged: DataFrame, panel: DataFrame, cell: float = 0.01) -> dict[str, DataFrame]:
    """The data of each exploration chart as (chart, bucket, count)."""
    def tag(df: DataFrame, chart: str, bucket) -> DataFrame:
        return df.select(F.lit(chart).alias("chart"), bucket.cast("string").alias("bucket"),
                         F.col("count").cast("bigint").alias("count"))

    hot = hotspot_density(flagged, cell)
    totals = area_totals(panel).withColumnRenamed("incident_count", "count")
    return {
        "trend": tag(monthly_trend(flagged), "trend", F.date_format("month_start", "yyyy-MM-dd")),
        "type": tag(top_incident_types(flagged), "type", F.col("primary_type")),
        "hour": tag(counts_by_hour(flagged), "hour", F.col("hour")),
        "weekday": tag(counts_by_weekday(flagged), "weekday", F.col("day_of_week")),
        "hotspot": tag(hot, "hotspot", F.concat_ws(":", F.col("lat_cell"), F.col("lon_cell"))),
        "area_total": tag(totals, "area_total", F.col("community_area")),
    }

