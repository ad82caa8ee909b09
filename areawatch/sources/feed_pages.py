"""Reader for feed pages: files whose lines are JSON arrays of flat records.

Every member is read as text under a declared schema, so a page that omits a
member (the feed leaves out null values) reads it as null, and no page is
scanned twice to infer types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from areawatch.constants import FEED_COLUMNS

PAGE_SCHEMA = StructType([StructField(c, StringType()) for c in FEED_COLUMNS])


def scan_json_pages(spark: SparkSession, pages_path: str, multi_line: bool = False) -> DataFrame:
    """All records of all pages as one all-text table; no pages gives an empty table.

    With ``multi_line`` each file is one JSON document spanning many lines;
    otherwise each line is one page. Files are read in parallel. A damaged page
    stops the read with an error, since its records would be missing.
    """
    try:
        df = spark.read.schema(PAGE_SCHEMA).option("multiLine", multi_line).option("mode", "FAILFAST").json(pages_path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], PAGE_SCHEMA)
        raise
    return df.select(*FEED_COLUMNS)
