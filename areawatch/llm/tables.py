"""Reading, storing and ordering document tables."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areawatch.session import run_folder
from areawatch.sources.tables import read_table

FIRST_KEY = -(2**63)
#: Text that a task's NumPy code works on at a time.
SLICE_BYTES = 5 << 20


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document table: doc_id, text, lang, source, n_chars."""
    return read_table(spark, tables_dir, "documents")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_column(name: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def row_key() -> Column:
    """A key for each row by its doc_id and text, so that rows without doc_id can be told apart."""
    return F.xxhash64("doc_id", "text")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or ``name`` with underscores after it if ``df`` has such a column already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Later steps read the stored rows, so the loss of an executor never repeats
    or changes what has been decided here.
    """
    path = run_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_key_order(docs: DataFrame, key: str = "doc_id", with_next: bool = False) -> DataFrame:
    """Deal ``docs`` out in ranges of ``key`` and sort each range.

    Range ``part`` holds only smaller keys than range ``part + 1``; there are as
    many ranges as shuffle partitions and none is empty. A null key comes
    first, rows with equal keys are ordered by text. Adds ``part`` and ``order_key``.

    With ``with_next``, each range also ends with the first rows of the range
    after it (the last one with those of the first), marked ``borrowed``, so
    that a task sees the successor of each of its rows.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.withColumn("order_key", F.coalesce(F.col(key).cast("long"), F.lit(FIRST_KEY)))
    marks = [k / parts for k in range(1, parts)] or [0.5]
    low, cuts = keyed.agg(
        F.min("order_key"), F.percentile_approx("order_key", F.array(*map(F.lit, marks)), 20 * parts)
    ).first()
    starts = np.array(sorted({k for k in cuts or [] if k > low})[: parts - 1], np.int64)

    @F.arrow_udf("array<int>")
    def ranges(keys: pa.Array) -> pa.Array:
        keys = keys.to_numpy(zero_copy_only=False)
        own = np.searchsorted(starts, keys, side="right")
        if not with_next:
            return pa.array(own[:, None].tolist(), pa.list_(pa.int32()))
        first = (keys == low) | np.isin(keys, starts)
        before = np.where(own == 0, len(starts), own - 1)
        return pa.array([[a, b] if f else [a] for a, b, f in zip(own.tolist(), before.tolist(), first.tolist())], pa.list_(pa.int32()))

    dealt = keyed.select("*", F.posexplode(ranges("order_key")).alias("copy", "part")).withColumn("borrowed", F.col("copy") == 1).drop("copy")
    return dealt.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "borrowed", "order_key", "text")


def batches_of(batches: Iterator[pa.RecordBatch], most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``most_bytes`` at most; a larger row stands alone."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * most_bytes / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            if part.num_rows > 1 and part.nbytes > 2 * most_bytes:
                yield from batches_of([part], most_bytes)
            else:
                yield part


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """A column's texts in slices of bounded size."""
    return (b["text"] for b in batches_of(iter([pa.RecordBatch.from_arrays([texts], ["text"])])))
