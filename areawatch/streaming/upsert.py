"""Id-keyed merges into the stored clean table and recounts of touched months.

The clean table is Parquet partitioned by ``month_start`` and keeps each
version's ``fetched_at`` (as ``_fetched_at``) so that later merges can break
date ties. A merge has two steps:

1. :func:`prepare_merge` cleans the new records, finds the stored versions of
   the same ids, keeps the winner of each id, and saves the new contents of all
   months in which a new or stored version lies. The clean table's months are only read.
2. :func:`apply_merge` puts the saved months in place of the stored ones. It
   reads nothing but the saved merge, so it can be repeated after a stop at any
   point and always ends with the same table.

A month left with no rows is overwritten with an empty file.

Beside its months, in ``_ids``, the clean table keeps a list of the months in which each id
has had a version, ordered by id. A merge looks its own ids up there and reads only the
months that it finds. The list may name a month without a version of the id, but never misses one:
it grows before the months are put in place. Overwriting the whole table removes the list, and
the next merge builds it anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from areawatch.operators import cleaning
from areawatch.operators.panel import COUNT_COLUMNS, KEYS, add_zscores, join_indicators, monthly_area_metrics
from areawatch.session import drop_folder, run_folder
from areawatch.sources.stages import current_version, has_many_small_files, read_stage, replace_stage, stage_has_rows, write_stage

STORED_CLEAN_COLUMNS = (*cleaning.CLEAN_COLUMNS, "_fetched_at")

ID_MONTHS = StructType([StructField("id", StringType()), StructField("month_start", DateType())])
MOST_SMALL_LISTS = 500


def latest_fetched(versions: DataFrame) -> DataFrame:
    """One version per id: the later date, then the later fetch, then a fixed order of the values."""
    return cleaning.latest_version(versions, [F.col("date").desc(), F.col("_fetched_at").desc(), *cleaning.tie_break()])


def clean_versions(records: DataFrame) -> DataFrame:
    """Clean rows of a batch (one winner per id) carrying their fetch time."""
    parsed = cleaning.with_event_time(records.select(*cleaning.FEED_COLUMNS, "fetched_at"))
    typed = latest_fetched(parsed.select(*cleaning.typed_columns(), F.col("fetched_at").alias("_fetched_at")))
    return typed.select("*", *cleaning.derived_columns()).select(*STORED_CLEAN_COLUMNS)


def write_clean_table(df: DataFrame, path: str) -> None:
    """Stores clean versions as the month-partitioned clean table, in few files a month however many tasks write."""
    write_stage(df.select(*STORED_CLEAN_COLUMNS), path, partition_by="month_start")


def overwrite_months(new_rows: DataFrame, path: str, months: list) -> None:
    """Replaces the given month partitions of ``path`` with ``new_rows``.

    ``new_rows`` must be stored apart from ``path``. Months with rows are
    replaced by a dynamic partition overwrite; months left empty are
    overwritten with an empty file.
    """
    present = {r.month_start for r in new_rows.select("month_start").distinct().collect()}
    if present:
        (new_rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month_start").parquet(path))
    nothing = new_rows.sparkSession.createDataFrame([], StructType([f for f in new_rows.schema if f.name != "month_start"]))
    for month in set(months) - present:
        nothing.write.mode("overwrite").parquet(f"{path}/month_start={month.isoformat()}")


def listed_months(spark: SparkSession, table_path: str, stored: DataFrame) -> DataFrame:
    """The clean table's list of ids and months; built from ``stored`` if there is none or it lies in many small files."""
    path = current_version(spark, f"{table_path}/_ids")
    if path is None or has_many_small_files(spark, path, MOST_SMALL_LISTS):
        return replace_stage(stored.select(*ID_MONTHS.names).sort("id"), f"{table_path}/_ids")
    return read_stage(spark, path, ID_MONTHS)


def with_ids_of(others: DataFrame, rows: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose id, null included, is among those of ``others``; with ``left_anti`` the rows whose id is not."""
    ids = others.select(F.col("id").alias("_id"))
    return rows.join(ids, rows["id"].eqNullSafe(ids["_id"]), how)


def prepare_merge(spark: SparkSession, table_path: str, batch_records: DataFrame, saved: str) -> None:
    """Saves under ``saved`` what merging the records into the clean table changes.

    The new versions have one row per id. Only those ids that the list knows are looked for in
    the stored months, and only the versions found there are left out when the months are copied.
    The months are known from the new and the stored versions before the winners are, so
    that the winners are found only once, while the months' new contents are written. The list
    of these months is written last, as one file: once it is there, the saved merge is
    complete (see :func:`is_prepared`).
    """
    write_stage(clean_versions(batch_records), f"{saved}/batch")
    schema = spark.read.parquet(f"{saved}/batch").select(*STORED_CLEAN_COLUMNS).schema
    batch = read_stage(spark, f"{saved}/batch", schema)
    stored = read_stage(spark, table_path, schema)
    first, last, new_months = batch.agg(F.min("id"), F.max("id"), F.collect_set("month_start")).first()
    near = listed_months(spark, table_path, stored).where(F.col("id").isNull() | F.col("id").between(first, last))
    with_ids_of(batch, near).write.mode("overwrite").parquet(f"{saved}/listed")
    listed = read_stage(spark, f"{saved}/listed", ID_MONTHS)
    batch.select(*ID_MONTHS.names).subtract(listed).write.mode("overwrite").parquet(f"{saved}/newly_listed")
    to_search = [r.month_start for r in listed.select("month_start").distinct().collect()]
    with_ids_of(listed, stored.where(F.col("month_start").isin(to_search))).write.mode("overwrite").parquet(f"{saved}/replaced")
    replaced = read_stage(spark, f"{saved}/replaced", schema)
    months = sorted({*new_months, *(r.month_start for r in replaced.select("month_start").distinct().collect())})
    kept = with_ids_of(replaced, stored.where(F.col("month_start").isin(months)), "left_anti")
    write_clean_table(kept.unionByName(latest_fetched(replaced.unionByName(batch))), f"{saved}/rows")
    spark.createDataFrame([(m,) for m in months], "month_start date").coalesce(1).write.mode("overwrite").parquet(f"{saved}/months")


def is_prepared(spark: SparkSession, saved: str) -> bool:
    """True when a complete merge that changes something is saved there."""
    return stage_has_rows(spark, f"{saved}/months")


def apply_merge(spark: SparkSession, table_path: str, saved: str) -> list:
    """Puts the saved months into the clean table; returns the months. Can be repeated."""
    months = [r.month_start for r in spark.read.parquet(f"{saved}/months").collect()]
    if months:
        newly_listed = read_stage(spark, f"{saved}/newly_listed", ID_MONTHS)
        newly_listed.write.mode("append").parquet(current_version(spark, f"{table_path}/_ids"))
        schema = spark.read.parquet(f"{saved}/batch").select(*STORED_CLEAN_COLUMNS).schema
        overwrite_months(read_stage(spark, f"{saved}/rows", schema), table_path, months)
    return months


def merge_clean_batch(spark: SparkSession, table_path: str, batch_records: DataFrame) -> list:
    """Merges new feed records into the stored clean table; returns the months rewritten."""
    saved = run_folder(spark, "merge")
    # New records often lie together at the end of a file, which few tasks read; all workers share in cleaning them.
    prepare_merge(spark, table_path, batch_records.repartition(spark.sparkContext.defaultParallelism), saved)
    months = apply_merge(spark, table_path, saved)
    drop_folder(spark, saved)
    return months


def recount_months(spark: SparkSession, clean_path: str, counts_path: str, months: list) -> None:
    """Recounts monthly_area_metrics for the given months into the stored counts table. Can be repeated."""
    if not months:
        return
    counts = monthly_area_metrics(spark.read.parquet(clean_path).where(F.col("month_start").isin(months)))
    staged = run_folder(spark, "recount")
    counts.write.partitionBy("month_start").parquet(staged)
    overwrite_months(read_stage(spark, staged, counts.schema), counts_path, months)
    drop_folder(spark, staged)


def refresh_stored_panel(spark: SparkSession, clean_path: str, panel_path: str, indicators: DataFrame,
                         months: list) -> None:
    """Recounts the touched months from the clean table and rewrites the stored panel.

    Counts of untouched months are taken from the stored panel; the z-scores
    depend on every row, so they are recomputed over the whole new panel. The
    new panel is staged first and then copied over the old one.
    """
    counts = spark.read.parquet(panel_path).select(*KEYS, *COUNT_COLUMNS).dropDuplicates(list(KEYS))
    if months:
        fresh = monthly_area_metrics(spark.read.parquet(clean_path).where(F.col("month_start").isin(months)))
        counts = counts.where(~F.col("month_start").isin(months)).unionByName(fresh.select(*KEYS, *COUNT_COLUMNS))
    staged = run_folder(spark, "panel")
    add_zscores(join_indicators(counts, indicators)).write.parquet(staged)
    spark.read.parquet(staged).write.mode("overwrite").parquet(panel_path)
    drop_folder(spark, staged)
