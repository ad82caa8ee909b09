"""Stage tables: write a DataFrame to storage and read it back with its schema.

Stages are Parquet by default (optionally partitioned), or headed CSV for
exchange with other tools. A written stage is also a lineage cut: later jobs
read the stored files instead of recomputing the plan that produced them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

# CSV options that keep text intact: quotes doubled, spaces kept, line breaks allowed.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}


def write_stage(df: DataFrame, path: str, partition_by: str | None = None, fmt: str = "parquet") -> None:
    """Overwrites the stage at ``path`` with ``df``.

    With ``partition_by``, rows are first brought together by that column: small
    partitions get one file each, large ones are split over several tasks.
    """
    if partition_by:
        df = df.hint("rebalance", partition_by)
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(partition_by)
    if fmt == "csv":
        w = w.options(**CSV_OPTIONS)
    w.save(path)


def read_stage(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Reads a Parquet stage; with ``schema`` the columns come back in its order and types."""
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name) for f in schema.fields])


def write_and_read(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Stores ``df`` as a Parquet stage and returns the stored rows."""
    schema = df.schema
    write_stage(df, path, partition_by)
    return read_stage(df.sparkSession, path, schema)


def replace_stage(df: DataFrame, folder: str, partition_by: str | None = None) -> DataFrame:
    """Stores ``df`` as the current table of the stage in ``folder`` and returns the stored rows.

    Each table is written to a version folder of its own, and the latest complete one is the
    stage (see :func:`current_stage`). So readers of the earlier table are not disturbed, a
    stopped write changes nothing, and no file is removed that this run has not made.
    """
    return write_and_read(df, f"{folder.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}", partition_by)


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The path of the table that the last complete :func:`replace_stage` has left in ``folder``, or None."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    versions = [v.getPath() for v in files.listStatus(path)] if files.exists(path) else []
    complete = [v.toString() for v in versions if files.exists(spark._jvm.org.apache.hadoop.fs.Path(v, "_SUCCESS"))]
    return max(complete, default=None)


def current_stage(spark: SparkSession, folder: str, schema: StructType | None = None) -> DataFrame | None:
    """The table that the last complete :func:`replace_stage` has left in ``folder``, or None."""
    path = current_version(spark, folder)
    return read_stage(spark, path, schema) if path else None


def has_many_small_files(spark: SparkSession, path: str, many: int, small_bytes: int = 1 << 20) -> bool:
    """True when more than ``many`` files lie under ``path`` and are smaller than ``small_bytes`` on average."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(folder)
    return found.getFileCount() > many and found.getLength() < found.getFileCount() * small_bytes


def is_stored(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when a stage exists at ``path``, empty or not; read errors other than a missing path are raised."""
    try:
        spark.read.format(fmt).load(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def stage_has_rows(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when a stage exists at ``path`` and holds at least one row."""
    return is_stored(spark, path, fmt) and not spark.read.format(fmt).load(path).isEmpty()


def write_csv_stage(df: DataFrame, path: str) -> None:
    """Stores ``df`` as headed CSV files (no index column), replacing any earlier stage."""
    write_stage(df, path, fmt="csv")


def read_csv_stage(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads a headed CSV stage as text and casts each column by its header name."""
    raw = spark.read.options(**CSV_OPTIONS, inferSchema="false").csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`") if f.name in raw.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name) if f.dataType.typeName() != "string" else c.cast("string").alias(f.name))
    return raw.select(*cols)


def write_json_record(df: DataFrame, path: str) -> None:
    """Stores a small record table as JSON lines, replacing any earlier one."""
    df.write.mode("overwrite").json(path)


def read_json_record(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads a JSON record table back with its declared schema."""
    df = spark.read.schema(schema).json(path)
    return df.select(*[F.col(f.name) for f in schema.fields])
