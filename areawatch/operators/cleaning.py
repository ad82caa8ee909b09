"""Cleaning of raw feed records into typed, deduplicated, flagged incidents.

Everything here is a narrow projection or filter except the deduplication,
which shuffles once on ``id``. The window that keeps each id's latest version
is planned with a partial group limit before the shuffle, so an id that holds
a large share of the rows (null ids all form one id) is reduced to one row per
input partition before it crosses the network.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areawatch.constants import FEED_COLUMNS
from areawatch.functions.numeric import decimal_double, decimal_integer_part, integer_code
from areawatch.functions.text import gun_related, is_homicide, is_injury, normalize_boolean
from areawatch.functions.time import calendar_columns, parse_event_time as parse_time

# Columns of the clean incident stage, in order.
CLEAN_COLUMNS = (
    "id", "date", "primary_type", "description", "location_description",
    "arrest", "domestic", "beat", "district", "ward", "community_area",
    "latitude", "longitude", "year", "month", "day", "hour", "day_of_week",
    "month_start", "gun_related",
)


def with_event_time(records: DataFrame, raw: str = "date", out: str = "date") -> DataFrame:
    """Parse the event-time text into ``out`` and drop unreadable rows."""
    return records.withColumn(out, parse_time(raw)).where(F.col(out).isNotNull())


def parse_event_time(records: DataFrame) -> DataFrame:
    """id, the raw date text, the parsed local time and fetched_at of readable rows."""
    return (
        records.select("id", F.col("date").alias("raw"), parse_time("date").alias("date"), "fetched_at")
        .where(F.col("date").isNotNull())
    )


def normalize_booleans(records: DataFrame, short: bool = False) -> DataFrame:
    """Raw and normalized arrest and domestic flags of every record."""
    return records.select(
        "id",
        F.col("arrest").alias("arrest_raw"),
        normalize_boolean("arrest", short).alias("arrest"),
        F.col("domestic").alias("domestic_raw"),
        normalize_boolean("domestic", short).alias("domestic"),
    )


def calendar_features(records: DataFrame) -> DataFrame:
    """Calendar parts of every record with a readable event time."""
    parsed = with_event_time(records.select("id", "date"))
    cal = calendar_columns("date")
    return parsed.select("id", "date", *[v.alias(k) for k, v in cal.items()])


def flag_gun_related(records: DataFrame) -> DataFrame:
    """The gun-related flag of every record."""
    return records.select("id", "primary_type", "description", gun_related().alias("gun_related"))


def flag_severity(records: DataFrame) -> DataFrame:
    """Homicide and injury flags of every record."""
    return records.select(
        "id", "primary_type", "description",
        is_homicide().alias("is_homicide"), is_injury().alias("is_injury"),
    )


def valid_area_rows(records: DataFrame) -> DataFrame:
    """Records whose area text is a decimal number, with its integer part."""
    return (
        records.select("id", F.col("community_area").alias("area_raw"),
                       decimal_integer_part("community_area").alias("community_area"))
        .where(F.col("community_area").isNotNull())
    )


def valid_geo_points(records: DataFrame) -> DataFrame:
    """Records whose latitude and longitude are both decimal numbers."""
    return (
        records.select("id", decimal_double("latitude").alias("latitude"),
                       decimal_double("longitude").alias("longitude"), "fetched_at")
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    )


def latest_version(df: DataFrame, order: Sequence[Column], *keys: str) -> DataFrame:
    """One row per id, or per ``keys`` if given (nulls form one key): the first row by ``order``."""
    w = Window.partitionBy(*(keys or ("id",))).orderBy(*order)
    return df.withColumn("_version", F.row_number().over(w)).where(F.col("_version") == 1).drop("_version")


def dedup_latest(records: DataFrame) -> DataFrame:
    """Each id's version with the latest event time, ties to the later fetch."""
    parsed = with_event_time(
        records.select("id", "date", "fetched_at", "primary_type", "description", "arrest", "community_area")
    )
    order = [F.col("date").desc(), F.col("fetched_at").desc()] + [
        F.col(c).desc_nulls_last() for c in ("primary_type", "description", "arrest", "community_area")]
    latest = latest_version(parsed, order)
    return latest.select("id", "date", "fetched_at", "primary_type", "description", "arrest", "community_area")


def typed_columns(short_booleans: bool = False) -> list[Column]:
    """Typed forms of the feed columns; ``date`` must already be parsed."""
    return [
        F.col("id").cast("string").alias("id"),
        F.col("date"),
        F.col("primary_type"),
        F.col("description"),
        F.col("location_description"),
        normalize_boolean("arrest", short_booleans).alias("arrest"),
        normalize_boolean("domestic", short_booleans).alias("domestic"),
        integer_code("beat").alias("beat"),
        integer_code("district").alias("district"),
        integer_code("ward").alias("ward"),
        decimal_integer_part("community_area").alias("community_area"),
        decimal_double("latitude").alias("latitude"),
        decimal_double("longitude").alias("longitude"),
    ]


def derived_columns() -> list[Column]:
    """Calendar parts and the gun-related flag of a typed incident."""
    cal = calendar_columns("date")
    return [v.alias(k) for k, v in cal.items()] + [gun_related().alias("gun_related")]


def with_feed_columns(records: DataFrame) -> DataFrame:
    """Adds the feed columns that the records lack, as nulls: such text matches nothing and such flags are never true."""
    absent = [c for c in FEED_COLUMNS if c not in records.columns]
    return records.withColumns({c: F.lit(None).cast("string") for c in absent}) if absent else records


def clean_incidents(records: DataFrame, dedup: bool = True, short_booleans: bool = False) -> DataFrame:
    """Typed, deduplicated, flagged incidents: one row per id.

    Rows with an unreadable event time are dropped first; then each id keeps
    its latest event time, ties going to the later ``fetched_at``. The flag is
    derived after deduplication, so the latest version of a record decides it.
    Feed columns that the records lack count as null.
    """
    records = with_feed_columns(records)
    has_fetch = "fetched_at" in records.columns
    parsed = with_event_time(records.select(*FEED_COLUMNS, *(["fetched_at"] if has_fetch else [])))
    typed = parsed.select(*typed_columns(short_booleans), *(["fetched_at"] if has_fetch else []))
    if dedup:
        order = [F.col("date").desc()] + ([F.col("fetched_at").desc()] if has_fetch else []) + tie_break()
        typed = latest_version(typed, order)
    return typed.select(*[c for c in typed.columns if c != "fetched_at"], *derived_columns())


def tie_break() -> list[Column]:
    """Final order among versions with the same date and fetch time: larger, non-null values first.

    Versions tied on both are normally identical; this makes the winner fixed
    when they are not, whatever the partitioning or batch split.
    """
    cols = ("primary_type", "description", "location_description", "arrest", "domestic",
            "beat", "district", "ward", "community_area", "latitude", "longitude")
    return [F.col(c).desc_nulls_last() for c in cols]


def filter_gun_related(clean: DataFrame) -> DataFrame:
    """Flagged clean incidents: the scope of every later aggregate."""
    return clean.where(F.col("gun_related"))


def _ntz(value: dt.datetime | dt.date | str) -> Column:
    if isinstance(value, (dt.datetime, dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def window_bounds(start, end, as_of=None) -> tuple[Column, Column]:
    """Both bounds if both are given, else the 365 days up to ``as_of`` (UTC now)."""
    if start is None or end is None:
        if as_of is None:
            as_of = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        as_of_col = _ntz(as_of)
        return as_of_col - F.expr("INTERVAL 365 DAYS"), as_of_col
    return _ntz(start), _ntz(end)


def extract_incident_window(records: DataFrame, start=None, end=None, as_of=None,
                            keep_fetch_time: bool = False) -> DataFrame:
    """Raw records whose event time lies in the window, flags normalized.

    Text columns are copied unchanged. ``fetched_at`` is carried only with
    ``keep_fetch_time``, which a stored raw stage needs so that a later
    deduplication can still break ties between versions with the same date.
    """
    lo, hi = window_bounds(start, end, as_of)
    t = parse_time("date")
    cols = [
        F.col(c) if c not in ("arrest", "domestic") else normalize_boolean(c).alias(c)
        for c in FEED_COLUMNS
    ]
    if keep_fetch_time:
        cols.append(F.col("fetched_at"))
    # Unreadable times are null and lie in no window; each further test of the time would parse it again.
    return records.where(t.between(lo, hi)).select(*cols)


def cap_rows(records: DataFrame, max_rows: int = 250_000) -> DataFrame:
    """The first ``max_rows`` readable records by event time, id, fetch time.

    Counts per day show on which day the limit falls. Earlier days are kept
    whole, and only that day's records are sorted.
    """
    parsed = parse_event_time(records).select("id", "date", "fetched_at")
    day = F.to_date("date")
    days = parsed.groupBy(day.alias("day")).count().withColumn("up_to", F.sum("count").over(Window.orderBy("day")))
    last = days.where(F.col("up_to") >= max_rows).orderBy("day").first()
    if last is None:
        return parsed
    on_last_day = parsed.where(day == F.lit(last["day"])).orderBy("date", F.asc_nulls_last("id"), "fetched_at")
    return parsed.where(day < F.lit(last["day"])).unionByName(on_last_day.limit(max_rows - last["up_to"] + last["count"]))


def union_batches(feed: DataFrame, bulk: DataFrame) -> DataFrame:
    """UNION ALL aligned by column name; missing columns are null."""
    return feed.unionByName(bulk, allowMissingColumns=True)


def _epoch_micros_ntz(c: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def merge_bulk_export(feed: DataFrame, bulk: DataFrame) -> DataFrame:
    """Feed records and the bulk export as one clean table, one row per id.

    Bulk rows carry ``case_number`` as id, US-format times and one-letter
    flags. Over both sources the latest event time wins, then the later
    version time (fetch or update), then the feed.
    """
    feed_rows = (
        with_event_time(feed.select(*FEED_COLUMNS, "fetched_at"))
        .select(*typed_columns(False), F.unix_micros("fetched_at").alias("_version"),
                F.lit("feed").alias("source"), F.lit(1).alias("_source_rank"))
    )
    bulk_rows = (
        bulk.withColumnRenamed("case_number", "id")
        .withColumn("date", parse_time("date", formats=("us",)))
        .where(F.col("date").isNotNull())
        .select(*typed_columns(True), _epoch_micros_ntz(parse_time("updated_on", formats=("us",))).alias("_version"),
                F.lit("bulk").alias("source"), F.lit(0).alias("_source_rank"))
    )
    both = feed_rows.unionByName(bulk_rows)
    latest = latest_version(
        both,
        [F.col("date").desc(), F.col("_version").desc_nulls_last(), F.col("_source_rank").desc(), *tie_break()],
    )
    return latest.select(*[c for c in CLEAN_COLUMNS if c not in ("year", "month", "day", "hour",
                                                                 "day_of_week", "month_start", "gun_related")],
                         *derived_columns(), "source")


def clean_like_dashboard(rows: DataFrame, id_col: str = "id") -> DataFrame:
    """The dashboard's cleaning of a fallback source: no deduplication, short flags accepted."""
    if "id" not in rows.columns and id_col in rows.columns:
        rows = rows.withColumnRenamed(id_col, "id")
    parsed = with_event_time(rows)
    return parsed.select(*typed_columns(True)).select("*", *derived_columns())
