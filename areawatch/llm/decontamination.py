"""Finds benchmark passages in training documents with a positional inverted index.

The index is stored in segments of whole documents, each listing the positions of
every word. A passage is looked up from its rarest words on: their positions,
shifted by the words' places in the passage, are intersected until nothing or
the passage is left. Segments are searched side by side and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areawatch.llm.tables import batches_of, store, text_column
from areawatch.llm.words import byte_strings, ragged, split_words

#: Words after which a segment is closed; it ends with a whole document.
SEGMENT_WORDS = 1_000_000
#: Characters of test items that are looked up at a time; more items take more passes.
BLOCK_CHARACTERS = 8_000_000

_SEGMENT = pa.schema(
    [("segment", pa.int64()), *((n, pa.binary()) for n in ("doc_ids", "null_ids", "doc_words", "terms", "counts", "positions"))]
)
SEGMENT_SCHEMA = "segment long, doc_ids binary, null_ids binary, doc_words binary, terms binary, counts binary, positions binary"


def _segments(batches: Iterator[pa.RecordBatch], segment_words: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32
    for batch in batches_of(batches):
        words, at = split_words(batch["text"])
        sizes = np.diff(at)
        group = (np.cumsum(sizes) - sizes) // segment_words
        edges = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(sizes))
        for a, b in zip(edges, edges[1:]):
            coded = words.slice(at[a], at[b] - at[a]).dictionary_encode()
            codes = coded.indices.to_numpy()
            keys = batch["doc_id"].slice(a, b - a)
            row = {
                "segment": number,
                "doc_ids": keys.fill_null(0).to_numpy().tobytes(),
                "null_ids": keys.is_null().to_numpy(zero_copy_only=False).tobytes(),
                "doc_words": sizes[a:b].astype(np.int64).tobytes(),
                "terms": b" ".join(byte_strings(coded.dictionary)),
                "counts": np.bincount(codes, minlength=len(coded.dictionary)).astype(np.uint32).tobytes(),
                "positions": np.argsort(codes, kind="stable").astype(np.uint32).tobytes(),
            }
            number += 1
            yield pa.RecordBatch.from_pylist([row], schema=_SEGMENT)


def build_index(docs: DataFrame, segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """Store the positions of every word of ``docs`` (doc_id, text), segment by segment.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z
    lower-cased. A null text has none.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_column().alias("text"))
    return store(texts.mapInArrow(partial(_segments, segment_words=segment_words), SEGMENT_SCHEMA), "word-index")


class Passages:
    """Windows of ``width`` words of test items; an item of fewer words is one window."""

    def __init__(self, items: list[tuple[str | None, str]], width: int):
        words, at = split_words(pa.array([t for _, t in items], pa.string()))
        coded = words.dictionary_encode()
        self.names = [n for n, _ in items]
        self.terms = coded.dictionary
        codes, sizes = coded.indices.to_numpy().astype(np.int64), np.diff(at)
        counts = np.where(sizes >= width, sizes - width + 1, (sizes > 0).astype(np.int64))
        self.item = np.repeat(np.arange(len(items)), counts)
        self.length = np.minimum(sizes, width)[self.item]
        first = ragged(at[:-1], counts)
        places = first[:, None] + np.minimum(np.arange(width), self.length[:, None] - 1)
        self.windows = codes[places] if len(first) else np.zeros((0, width), np.int64)

    def order_by(self, corpus_counts: np.ndarray) -> None:
        """Fix the order in which a window's words are looked up: rarest in the corpus first."""
        places = np.broadcast_to(np.arange(self.windows.shape[1]), self.windows.shape)
        counts = np.where(places < self.length[:, None], corpus_counts[self.windows], np.iinfo(np.int64).max)
        self.order = np.argsort(counts, axis=1, kind="stable")


def _find(passages: Passages, positions: np.ndarray, counts: np.ndarray, terms: pa.Array, doc_words: np.ndarray, slack: int):
    """(window, first word, exact) of every occurrence in a segment."""
    known = pc.index_in(passages.terms, value_set=terms).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    windows = known[passages.windows] if len(known) else passages.windows
    alive = np.flatnonzero((windows >= 0).all(axis=1))
    ends = np.cumsum(counts)
    rarest = windows[alive, passages.order[alive, 0]]
    window = np.repeat(alive, counts[rarest])
    first = positions[ragged((ends - counts)[rarest], counts[rarest])].astype(np.int64) - passages.order[window, 0]
    word_at = np.full(len(positions) + 2 * slack + passages.windows.shape[1] * 2, -1, np.int64)
    shift = slack + passages.windows.shape[1]
    word_at[positions.astype(np.int64) + shift] = np.repeat(np.arange(len(counts)), counts)
    exact = np.ones(len(window), bool)
    for step in range(1, passages.windows.shape[1]):
        place = passages.order[window, step]
        needed = step < passages.length[window]
        wanted, here = windows[window, place], first + place + shift
        same = (word_at[here] == wanted) | ~needed
        near = same.copy()
        for k in range(1, slack + 1):
            near |= (word_at[here - k] == wanted) | (word_at[here + k] == wanted)
        exact &= same
        window, first, exact = window[near], first[near], exact[near]
    doc_ends = np.cumsum(doc_words)
    doc = np.searchsorted(doc_ends, np.clip(first, 0, None), side="right")
    inside = (first >= 0) & (first + passages.length[window] <= np.append(doc_ends, 0)[doc])
    return window[inside], first[inside], exact[inside], doc[inside]


_MATCH = pa.struct([("item", pa.int64()), ("first", pa.int64()), ("end", pa.int64()), ("exact", pa.bool_())])


def _search(batches: Iterator[pa.RecordBatch], passages: Passages, slack: int) -> Iterator[pa.RecordBatch]:
    for batch in batches_of(batches):
        for row in batch.to_pylist():
            doc_words = np.frombuffer(row["doc_words"], np.int64)
            terms = row["terms"].split(b" ") if row["terms"] else []
            counts = np.frombuffer(row["counts"], np.uint32).astype(np.int64)
            found = _find(passages, np.frombuffer(row["positions"], np.uint32), counts, pa.array(terms, pa.large_binary()), doc_words, slack)
            window, first, exact, doc = found
            item, first = passages.item[window], first - (np.cumsum(doc_words) - doc_words)[doc]
            end = first + passages.length[window]
            # Windows of one item that overlap or touch become one match.
            order = np.lexsort((first, exact, item, doc))
            doc, item, first, end, exact = (x[order] for x in (doc, item, first, end, exact))
            new = np.ones(len(doc), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (exact[1:] != exact[:-1]) | (first[1:] > end[:-1])
            begins = np.flatnonzero(new)
            ends = np.append(begins[1:], len(doc))[: len(begins)] - 1
            matches = pa.StructArray.from_arrays([pa.array(x) for x in (item[begins], first[begins], end[ends], exact[begins])], fields=list(_MATCH))
            offsets = np.searchsorted(doc[begins], np.arange(len(doc_words) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_pydict(
                {
                    "segment": pa.array(np.full(len(doc_words), row["segment"])),
                    "place": pa.array(np.arange(len(doc_words))),
                    "doc_id": pa.array(np.frombuffer(row["doc_ids"], np.int64), mask=np.frombuffer(row["null_ids"], bool)),
                    "n_words": pa.array(doc_words),
                    "matches": pa.ListArray.from_arrays(pa.array(offsets), matches),
                }
            )


def corpus_counts(index: DataFrame, terms: pa.Array) -> np.ndarray:
    """How often each of ``terms`` occurs in the indexed documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches_of(batches):
            for words, counts in zip(batch["terms"].to_pylist(), batch["counts"].to_pylist()):
                at = pc.index_in(terms, value_set=pa.array(words.split(b" "), pa.large_binary())).fill_null(-1).to_numpy(zero_copy_only=False)
                total[at >= 0] += np.frombuffer(counts, np.uint32)[at[at >= 0]] if words else 0
        yield pa.RecordBatch.from_pydict({"term": pa.array(np.arange(len(terms))), "n": pa.array(total)})

    rows = index.select("terms", "counts").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(len(terms), np.int64)
    found[rows["term"]] = rows["n"]
    return found


def find_passages(index: DataFrame, items: DataFrame, width: int = 10, slack: int = 0) -> DataFrame:
    """Look up every window of ``width`` words of ``items`` (item_id, text) in an index.

    Returns one row per indexed document: doc_id, n_words and matches, an array of
    (item_id, first, end, exact) in word positions, ends exclusive. An exact match
    is the passage word by word. With ``slack``, there are also near matches:
    the passage's rarest word occurs and every other word stands within ``slack``
    words of its place beside it. Items without words match nothing.

    Items are looked up in blocks of bounded size, each against all segments.
    """
    texts = items.select(F.col("item_id").cast("string").alias("item_id"), text_column().alias("text"))
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(total // BLOCK_CHARACTERS) + 1
    found = None
    for k in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        passages = Passages([(r.item_id, r.text) for r in rows], width)
        passages.order_by(corpus_counts(index, passages.terms))
        names = F.lit([n if n is not None else "" for n in passages.names] or [""])
        hits = index.mapInArrow(
            partial(_search, passages=passages, slack=slack),
            "segment long, place long, doc_id long, n_words long, matches array<struct<item:long,first:long,end:long,exact:boolean>>",
        ).withColumn(
            "matches",
            F.transform("matches", lambda m: F.struct(F.get(names, m["item"]).alias("item_id"), m["first"].alias("first"), m["end"].alias("end"), m["exact"].alias("exact"))),
        )
        found = hits if found is None else found.union(hits)
    if blocks > 1:
        found = found.groupBy("segment", "place").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches")
        )
    return found.select("doc_id", "n_words", "matches")


def exact_matches(matches: str = "matches") -> Column:
    """The matches that are word by word."""
    return F.filter(matches, lambda m: m["exact"])


def words_covered(matches: Column) -> Column:
    """How many words lie in at least one of ``matches``."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["first"].alias("first"), m["end"].alias("end"))))
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        spans,
        start,
        lambda done, s: F.struct(
            F.greatest(done["end"], s["end"]).alias("end"),
            (done["n"] + F.greatest(F.lit(0).cast("long"), s["end"] - F.greatest(done["end"], s["first"]))).alias("n"),
        ),
        lambda done: done["n"],
    )
