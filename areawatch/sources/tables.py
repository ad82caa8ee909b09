"""Readers for the input tables, stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INCIDENT_RECORDS = "incident_records"
BULK_EXPORT_ROWS = "bulk_export_rows"
INDICATOR_SHEETS = "indicator_sheets"
BOUNDARY_DOCUMENTS = "boundary_documents"
VIEW_REQUESTS = "view_requests"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table; Parquet keeps column pruning and filter pushdown."""
    return spark.read.parquet(table_path(tables_dir, name))


def incident_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed records: 13 text columns plus ``fetched_at``."""
    return read_table(spark, tables_dir, INCIDENT_RECORDS)


def bulk_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's bulk export: ``case_number`` instead of ``id``, plus ``block``, ``updated_on``."""
    return read_table(spark, tables_dir, BULK_EXPORT_ROWS)


def indicator_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloaded indicator CSV documents, one per row."""
    return read_table(spark, tables_dir, INDICATOR_SHEETS)


def boundary_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloaded boundary GeoJSON documents, one per row."""
    return read_table(spark, tables_dir, BOUNDARY_DOCUMENTS)


def view_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard filter requests, one per page view."""
    return read_table(spark, tables_dir, VIEW_REQUESTS)
