"""Structured Streaming jobs that keep the clean table and monthly counts current.

The feed is read as a file stream. Each micro-batch is first turned into a
saved merge under its batch id (see :mod:`areawatch.streaming.upsert`), which
is then applied to the clean table and, when asked, followed by a recount of
the months it touched. If the job stops anywhere in between, the restarted
stream hands over the same batch again: the saved merge is applied once more
and all of its months are recounted, so nothing is lost or counted twice.
Records that arrive months late are applied like any other version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from areawatch.operators import cleaning
from areawatch.operators.panel import COUNT_COLUMNS, monthly_area_metrics
from areawatch.session import drop_folder
from areawatch.sources.stages import is_stored, read_stage
from areawatch.streaming import upsert

FEED_SCHEMA = StructType(
    [StructField(c, StringType()) for c in cleaning.FEED_COLUMNS] + [StructField("fetched_at", TimestampType())]
)


def stored_clean_schema(spark: SparkSession) -> StructType:
    """Schema of the stored clean table (clean columns plus ``_fetched_at``)."""
    return upsert.clean_versions(spark.createDataFrame([], FEED_SCHEMA)).schema


def counts_schema(spark: SparkSession) -> StructType:
    """Schema of the stored counts table."""
    clean = upsert.clean_versions(spark.createDataFrame([], FEED_SCHEMA))
    return monthly_area_metrics(clean).select("community_area", *COUNT_COLUMNS, "month_start").schema


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Creates an empty month-partitioned table at ``path`` if nothing is stored there."""
    if not is_stored(spark, path):
        spark.createDataFrame([], schema).write.mode("append").partitionBy("month_start").parquet(path)


def run_feed_stream(spark: SparkSession, source_dir: str, clean_path: str, checkpoint_path: str,
                    counts_path: str | None = None, files_per_batch: int = 1) -> None:
    """Processes every feed file available under ``source_dir`` and stops.

    Each micro-batch is upserted into ``clean_path``; with ``counts_path`` the
    area-month counts of the touched months are recounted there. Saved merges
    lie beside the stream's progress; each goes once a later batch has begun.
    """
    ensure_table(spark, clean_path, stored_clean_schema(spark))
    if counts_path:
        ensure_table(spark, counts_path, counts_schema(spark))
    finished: list[str] = []

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        saved = f"{checkpoint_path}/merges/{batch_id}"
        if not upsert.is_prepared(spark, saved):
            # Few tasks read a feed file, however large it is; all workers share in cleaning its records.
            spread = batch.repartition(spark.sparkContext.defaultParallelism)
            upsert.prepare_merge(spark, clean_path, spread, saved)
            finished.append(saved)
        months = upsert.apply_merge(spark, clean_path, saved)
        if counts_path:
            upsert.recount_months(spark, clean_path, counts_path, months)
        for earlier in [f for f in finished if f != saved]:
            drop_folder(spark, earlier)
            finished.remove(earlier)

    stream = (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    query = (stream.writeStream.foreachBatch(apply_batch)
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    """The streamed clean table in clean-stage columns."""
    return read_stage(spark, clean_path, stored_clean_schema(spark)).select(*cleaning.CLEAN_COLUMNS)


def read_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The streamed area-month counts."""
    return read_stage(spark, counts_path, counts_schema(spark)).select("community_area", "month_start", *COUNT_COLUMNS)
