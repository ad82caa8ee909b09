"""Packs tokenized documents into fixed-length training sequences.

Packing is a cutting-stock problem: a sequence is a stock length and a pattern
says which piece lengths fill it. Documents are cut so that few lengths occur;
a linear program over the histogram of lengths, solved by column generation,
says how often to use each pattern, and the pieces take its places by rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areawatch.llm.tables import batches_of, store, text_column
from areawatch.llm.tokenize import piece_encoder
from areawatch.llm.words import ragged
from areawatch.session import broadcast_if_small

CAPACITY = 2048
#: Piece lengths are full sequences, multiples of this, and what then remains.
GRAIN = 64

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, shard int, rank_in_shard long"


def piece_lengths(tokens: np.ndarray, capacity: int = CAPACITY, grain: int = GRAIN) -> tuple[np.ndarray, np.ndarray]:
    """Cut documents of ``tokens`` ids: the document number and the length of each piece."""
    full, rest = np.divmod(tokens, capacity)
    counts = np.stack([full, (rest >= grain).astype(np.int64), (rest % grain > 0).astype(np.int64)], 1)
    lengths = np.stack([np.full_like(tokens, capacity), rest - rest % grain, rest % grain], 1)
    repeats = counts.ravel()
    return np.repeat(np.repeat(np.arange(len(tokens)), 3), repeats), np.repeat(lengths.ravel(), repeats)


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int, capacity: int, grain: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    encoder, seen, shard = piece_encoder(tokenizer_path), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
    for batch in batches_of(batches):
        ids, at = encoder.encode(batch["text"])
        tokens = np.diff(at) + 1
        ends = np.cumsum(tokens)
        whole = np.full(ends[-1], end_id, np.uint32)
        whole[ragged(ends - tokens, tokens - 1)] = ids
        doc, length = piece_lengths(tokens, capacity, grain)
        stop = np.cumsum(length)
        order = np.argsort(length, kind="stable")
        groups = np.flatnonzero(np.diff(length[order], prepend=-1))
        rank = np.empty(len(length), np.int64)
        rank[order] = np.arange(len(length)) - np.repeat(groups, np.diff(np.append(groups, len(length))))
        rank += seen[length]
        seen += np.bincount(length, minlength=capacity + 1)
        data = whole.astype("<u4").tobytes()
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch["doc_id"].take(pa.array(doc)),
                "start": pa.array(stop - length - (ends - tokens)[doc]),
                "length": pa.array(length),
                "doc_tokens": pa.array(tokens[doc]),
                "ids": pa.array([data[4 * (e - n) : 4 * e] for e, n in zip(stop.tolist(), length.tolist())], pa.binary()),
                "shard": pa.array(np.full(len(length), shard, np.int32)),
                "rank_in_shard": pa.array(rank),
            }
        )


def best_pattern(values: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The pattern of greatest value that fits: an unbounded knapsack by dynamic programming."""
    pad = int(lengths.max(initial=0))
    best, last = np.full(pad + capacity + 1, -np.inf), np.full(capacity + 1, -1)
    best[pad] = 0.0
    from_room = pad - lengths
    for room in range(1, capacity + 1):
        gain = best[from_room + room] + values
        k = gain.argmax()
        before = best[pad + room - 1]
        if gain[k] > before + 1e-12:
            best[pad + room], last[room] = gain[k], k
        else:
            best[pad + room] = before
    pattern, room = np.zeros(len(lengths), np.int64), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= int(lengths[last[room]])
    return pattern


def cutting_patterns(lengths: np.ndarray, demand: np.ndarray, capacity: int, most_columns: int = 2_000) -> list[tuple[np.ndarray, int]]:
    """Patterns and how many sequences follow each, so that every piece has a place.

    The revised simplex method keeps one pattern per length. Dual prices value the
    lengths, the knapsack finds the pattern worth most, and it enters the basis
    until no pattern is worth more than the sequence it fills. Counts are rounded
    down; the few pieces left over are packed first-fit, longest first.
    """
    lengths, demand = lengths.astype(np.int64), demand.astype(np.int64)
    n = len(lengths)
    if not n:
        return []
    basis = np.diag(capacity // lengths).astype(float)
    inverse = np.linalg.inv(basis)
    amounts = inverse @ demand
    for _ in range(most_columns):
        prices = inverse.sum(axis=0)
        pattern = best_pattern(np.maximum(prices, 0), lengths, capacity)
        if prices @ pattern <= 1 + 1e-7:
            break
        direction = inverse @ pattern
        ratios = np.where(direction > 1e-9, amounts / np.where(direction > 1e-9, direction, 1), np.inf)
        out = int(ratios.argmin())
        basis[:, out] = pattern
        inverse = np.linalg.inv(basis)
        amounts = np.maximum(inverse @ demand, 0)
    plan, left = [], demand.copy()
    for k in np.argsort(-amounts, kind="stable"):
        pattern = basis[:, k].round().astype(np.int64)
        used = pattern > 0
        times = int(min(np.floor(amounts[k] + 1e-6), (left[used] // pattern[used]).min()))
        if times > 0:
            plan.append((pattern, times))
            left -= pattern * times
    while left.any():
        pattern, room = np.zeros(n, np.int64), capacity
        for k in np.argsort(-lengths):
            pattern[k] = min(left[k], room // lengths[k])
            room -= int(pattern[k] * lengths[k])
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, times))
        left -= pattern * times
    return plan


def pattern_places(lengths: np.ndarray, plan: list[tuple[np.ndarray, int]]) -> list[tuple[int, int, int, int, int, int]]:
    """The places a plan has for each length, by rank.

    Rows are (length, first rank, end rank, pieces in a sequence, first sequence, offset).
    """
    taken, sequence, places = np.zeros(len(lengths), np.int64), 0, []
    for pattern, times in plan:
        offset = 0
        for k in np.flatnonzero(pattern):
            end = taken[k] + pattern[k] * times
            places.append((int(lengths[k]), int(taken[k]), int(end), int(pattern[k]), sequence, offset))
            taken[k], offset = end, offset + int(pattern[k] * lengths[k])
        sequence += times
    return places


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY, grain: int = GRAIN) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` ids; one row per piece.

    ``docs`` needs doc_id and text; other columns are ignored and a null text is
    empty. Each document's ids end with ``end_id``. Rows hold doc_id, start (ids of
    the document before the piece), length, doc_tokens, ids (little-endian unsigned
    32-bit integers), sequence_id and offset. An empty table gives no rows.
    """
    spark = docs.sparkSession
    cut = partial(_pieces, tokenizer_path=tokenizer_path, end_id=end_id, capacity=capacity, grain=grain)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_column().alias("text"))
    pieces = store(texts.mapInArrow(cut, PIECE_SCHEMA), "pieces")
    counts = store(pieces.groupBy("length", "shard").agg(F.count("*").alias("n")), "piece-counts")
    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = counts.select("length", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ranks_before"))
    histogram = counts.groupBy("length").agg(F.sum("n").alias("n")).orderBy("length").collect()
    lengths, demand = np.array([r.length for r in histogram], np.int64), np.array([r.n for r in histogram], np.int64)
    plan = pattern_places(lengths, cutting_patterns(lengths, demand, capacity))
    places = spark.createDataFrame(
        plan, "length long, first_rank long, end_rank long, each long, first_sequence long, first_offset long"
    )
    rank = F.col("ranks_before") + F.col("rank_in_shard")
    place = rank - F.col("first_rank")
    return (
        pieces.join(broadcast_if_small(shards), ["length", "shard"])
        .join(F.broadcast(places), "length")
        .where((rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
        .select(
            "doc_id", "start", "length", "doc_tokens", "ids",
            (F.col("first_sequence") + F.floor(place / F.col("each"))).alias("sequence_id"),
            (F.col("first_offset") + F.pmod(place, F.col("each")) * F.col("length")).alias("offset"),
        )
    )
