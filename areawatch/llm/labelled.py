"""Learning from all labelled documents, on all workers, and what the models share.

The labelled texts are measured once and stored in bundles. In each round, every
bundle improves the model of the round before on its own, and the mean of all
changes makes the next model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areawatch.llm.tables import batches_of, store, text_column
from areawatch.session import broadcast_if_small

#: Documents and bytes of text in a bundle, about and at most.
BUNDLE_DOCUMENTS = 5_000
BUNDLE_BYTES = 16 << 20
#: One document in so many does not change the model but tunes its thresholds.
TUNING = 5
#: Changes are rounded to this fraction, so that their sum is exact and does not depend on its order.
FRACTION = 2.0**-36
#: Logits are counted in steps of this size.
LOGIT_STEP = 0.01
#: Tables as large as a model are fetched in so many parts.
FETCHES = 8


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the part that is kept for testing: the check sum of its id tells."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn: Column) -> DataFrame:
    """The text and label of every labelled document, and ``tuning``, true for a fifth of them.

    ``docs`` needs doc_id and text, ``labels`` doc_id and the 0/1 column ``label``;
    rows with a null in them are not used, nor rows for which ``learn`` is false.
    ``place`` is a hash of the id. Where a class would be missing on either side, no row is for tuning.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    known = known.where(learn & F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)).dropDuplicates(["doc_id"])
    known = known.withColumn("place", F.xxhash64("doc_id")).withColumn("tuning", F.pmod("place", F.lit(TUNING)) == 0)
    if known.select("label", "tuning").distinct().count() < 4:
        known = known.withColumn("tuning", F.lit(False))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_column().alias("text"))
    return texts.join(broadcast_if_small(known), "doc_id").select("text", "label", "tuning", "place")


def bundles_of(texts: DataFrame, measure: Callable[[pa.Array], tuple[np.ndarray, ...]]) -> DataFrame | None:
    """Every text of :func:`labelled_texts`, measured and stored in bundles; None unless both labels occur.

    A bundle holds the labels, the tuning marks and the results of ``measure``, each as a list of numbers.
    """
    counts = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(batches, BUNDLE_BYTES):
            marks = [batch[c].cast(pa.int32()).to_numpy() for c in ("label", "tuning")]
            found = [m.ravel().astype(np.int32) for m in in_parts(batch["text"].to_pandas(), measure)]
            yield pa.RecordBatch.from_arrays([pa.array([[*marks, *found]], pa.list_(pa.list_(pa.int32())))], ["measures"])

    dealt = texts.repartition(1 + sum(counts.values()) // BUNDLE_DOCUMENTS, "place").sortWithinPartitions("place", "text")
    return store(dealt.mapInArrow(measured, "measures array<array<int>>"), "labelled-bundles")


def from_bundles(bundles: DataFrame, work: Callable[..., dict[str, np.ndarray]], schema: str) -> DataFrame:
    """The rows that ``work`` makes of each bundle's lists, by column."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle in batch["measures"]:
                yield pa.RecordBatch.from_pydict(work(*(m.values.to_numpy() for m in bundle)))

    return bundles.mapInArrow(rows, schema)


def fetched(rows: DataFrame) -> Iterator[pa.RecordBatch]:
    """The rows, computed on all workers and fetched part by part, so that a large model's numbers are never here all at once."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as stream:
                stream.write_batch(batch)
            yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["packed"])

    for row in rows.mapInArrow(packed, "packed binary").repartition(FETCHES).toLocalIterator():
        yield from pa.ipc.open_stream(row.packed)


def next_model(bundles: DataFrame, model: Any, improve: Callable[..., Any]) -> Any:
    """``model`` after each bundle has improved it on its own: each row of its numbers changes by the mean of its changes.

    ``improve`` gets the model and a bundle's lists and returns a new model.
    """
    shared = bundles.sparkSession.sparkContext.broadcast(model)
    before = model.numbers()
    columns = [f"c{k}" for k in range(before.shape[1])]

    def changes(*lists: np.ndarray) -> dict[str, np.ndarray]:
        change = improve(shared.value, *lists).numbers().astype(np.float64) - shared.value.numbers()
        rows = np.flatnonzero(change.any(axis=1))
        return {"row": rows.astype(np.int32), **dict(zip(columns, (np.rint(change[rows] / FRACTION) * FRACTION).T))}

    changed = from_bundles(bundles, changes, "row int, " + ", ".join(f"{c} double" for c in columns))
    kind = "float" if before.dtype == np.float32 else "double"
    for means in fetched(changed.groupBy("row").agg(*(F.avg(c).cast(kind).alias(c) for c in columns))):
        before[means["row"].to_numpy()] += np.stack([means[c].to_numpy() for c in columns], axis=1)
    shared.destroy()
    return model.with_numbers(before)


def counted_logits(bundles: DataFrame, model: Any, judge: Callable[..., dict[str, np.ndarray]]) -> pd.DataFrame:
    """How many documents of each label, group and tuning mark have which logit, over all bundles.

    ``judge`` gets the model and a bundle's lists and returns each document's logit and group.
    """
    shared = bundles.sparkSession.sparkContext.broadcast(model)

    def counts(labels: np.ndarray, tuning: np.ndarray, *lists: np.ndarray) -> dict[str, np.ndarray]:
        logits, groups = judge(shared.value, *lists)
        cells = np.stack([labels, tuning, groups, np.rint(logits / LOGIT_STEP)]).astype(np.int64)
        found, weights = np.unique(cells, axis=1, return_counts=True)
        return dict(zip(("label", "tuning", "group", "cell", "weight"), [*found, weights]))

    keys = ["label", "tuning", "group", "cell"]
    found = from_bundles(bundles, counts, "label long, tuning long, group long, cell long, weight long")
    table = found.groupBy(*keys).agg(F.sum("weight").alias("weight")).toPandas().sort_values(keys, ignore_index=True)
    shared.destroy()
    return table.assign(logit=table["cell"] * LOGIT_STEP)


def balance(labels: np.ndarray) -> np.ndarray:
    """A weight for each document, so that both labels weigh the same."""
    return (len(labels) / (2 * np.maximum(np.bincount(labels, minlength=2), 1)))[labels]


def in_parts(texts: pd.Series, measure: Callable[[pa.Array], tuple[np.ndarray, ...]], size: int = 400) -> list[np.ndarray]:
    """``measure`` applied to some texts at a time, to hold little memory, and its results joined.

    Its last result says where each text's entries start, one more at the end.
    """
    found = [measure(pa.array(texts.iloc[k : k + size], pa.string())) for k in range(0, len(texts), size)]
    starts, before = [np.zeros(1, np.int64)], 0
    for *_, at in found:
        starts.append(at[1:] + before)
        before += at[-1]
    return [*(np.concatenate(column) for column in list(zip(*found))[:-1]), np.concatenate(starts)]


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, safe for large values."""
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def best_threshold(values: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The threshold with the least weighted error, in the middle of the widest such gap."""
    order = np.argsort(values, kind="stable")
    values, labels, weights = values[order], labels[order], weights[order]
    errors = np.concatenate([[0], np.cumsum(np.where(labels == 1, weights, -weights))]) + weights[labels == 0].sum()
    low = np.concatenate([[values[0] - 2], values])
    high = np.concatenate([values, [values[-1] + 2]])
    least = errors <= errors[high > low].min() + 1e-9
    gaps = np.where(least, high - low, -1)
    k = int(gaps.argmax())
    return float((low[k] + high[k]) / 2)
