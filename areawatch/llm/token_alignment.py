"""How the tokens of two vocabularies correspond, text by text and over a whole collection.

A text's tokens by both vocabularies are cut into groups where both end at the
same byte; the two tokens that end there are linked. For each linked pair of
ids a compressed bitmap holds the documents in which it occurs, and further bit
planes hold how many more times. Bitmaps are merged by OR; their set bits give
document and link counts, and the same bitmaps carry scores back to the documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areawatch.llm.piece_merges import PieceMerger, spaced
from areawatch.llm.tables import batches_of, store, text_column
from areawatch.llm.token_counts import byte_characters
from areawatch.llm.tokenize import PieceTable, piece_bounds
from areawatch.llm.words import ragged, text_bytes

#: Flags of an aligned token: it belongs to the second vocabulary, ends its group, or spoils its text.
SECOND, LAST, SPOILED = 1 << 29, 1 << 30, 1 << 31
ID = SECOND - 1

BLOCK_ROWS = 8192
#: Bitmap words held in a task before they are merged and passed on.
MOST_WORDS = 4_000_000

ALIGNED = (
    "block long, slot int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "links array<struct<a: int, b: int, n: int>>"
)


class TokenAligner:
    """Aligns the tokens of a byte-level vocabulary (first) with those of a sentencepiece one (second)."""

    def __init__(self, first_path: str, second_path: str):
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(first_path)
        self.first.encode_special_tokens = True
        to_byte = byte_characters()
        names = {i: name for name, i in self.first.get_vocab(with_added_tokens=False).items()}
        texts = [bytes(to_byte[c] for c in names.get(i, "")) for i in range(max(names) + 1)]
        self.first_sizes = np.array([len(t) for t in texts], np.int64)
        self.first_starts = np.cumsum(self.first_sizes) - self.first_sizes
        self.first_data = np.frombuffer(b"".join(texts), np.uint8)
        self.second = PieceMerger(second_path)
        self.table = PieceTable(self._aligned, np.uint32, self._bounds)
        most = max(len(texts), len(self.second.sizes))
        self.digits = np.zeros((4, most, 8), np.uint8)
        for k, mark in enumerate((b",", b"|", b";", b"")):
            self.digits[k] = np.frombuffer(b"".join((b"%d" % i + mark).ljust(8, b"\0") for i in range(most)), np.uint8).reshape(-1, 8)

    def _bounds(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where neither vocabulary has a token that reaches across."""
        return np.intersect1d(piece_bounds(data, at), self.second.word_bounds(data, at), assume_unique=True)

    def _aligned(self, pieces: list[str]) -> Iterable[tuple[list[str], np.ndarray, np.ndarray]]:
        """Both vocabularies' ids of each piece in the order of its groups, with flags."""
        encoded = [e.ids for e in self.first.encode_batch_fast(pieces, add_special_tokens=False)]
        first = np.fromiter((i for ids in encoded for i in ids), np.int64)
        first_at = np.concatenate([[0], np.cumsum([len(ids) for ids in encoded])])
        second, second_ends = self.second.merge(pieces)
        second_at = np.concatenate([[0], second_ends])
        texts = [p.encode() for p in pieces]
        same = np.array([
            a == b == text for text, a, b in zip(
                texts, stretches(first, first_at, self.first_sizes, self.first_starts, self.first_data),
                stretches(second, second_at, self.second.sizes, self.second.starts, self.second.data))
        ])
        if not same.all():
            spoiled = np.flatnonzero(~same)
            yield [pieces[k] for k in spoiled], np.full(len(spoiled), SPOILED), np.arange(1, len(spoiled) + 1)
            pieces = [pieces[k] for k in np.flatnonzero(same)]
            sizes = [np.diff(at) for at in (first_at, second_at)]
            first, second = (ids[np.repeat(same, n)] for ids, n in zip((first, second), sizes))
            first_at, second_at = (np.concatenate([[0], np.cumsum(n[same])]) for n in sizes)
        yield pieces, self._in_groups(first, second), first_at[1:] + second_at[1:]

    def _in_groups(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Group by group the tokens of the first vocabulary, then those of the second."""
        ends = np.cumsum(self.first_sizes[first]), np.cumsum(self.second.sizes[second])
        shared = np.intersect1d(*ends, assume_unique=True)
        groups = [np.searchsorted(shared, e) for e in ends]
        counts = [np.bincount(g, minlength=len(shared)) for g in groups]
        after = np.cumsum(counts[0]), np.cumsum(counts[1]) - counts[1]
        out = np.zeros(len(first) + len(second), np.int64)
        out[np.arange(len(first)) + after[1][groups[0]]] = first | np.isin(ends[0], shared, assume_unique=True) * LAST
        out[np.arange(len(second)) + after[0][groups[1]]] = second | SECOND | np.isin(ends[1], shared, assume_unique=True) * LAST
        return out

    def align(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' flagged tokens in one array, and where each text's start; spoiled texts have none."""
        tokens, at = self.table.look_up(texts)
        tokens = tokens.astype(np.int64)
        spoiled = np.flatnonzero(tokens == SPOILED)
        if len(spoiled):
            texts_hit = np.unique(np.searchsorted(at, spoiled, side="right") - 1)
            sizes = np.diff(at)
            keep = np.ones(len(sizes), bool)
            keep[texts_hit] = False
            tokens = tokens[np.repeat(keep, sizes)]
            at = np.concatenate([[0], np.cumsum(sizes * keep)])
        return tokens, at

    def written(self, tokens: np.ndarray, at: np.ndarray) -> pa.Array:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        last = tokens & LAST > 0
        mark = np.where(last, np.where(tokens & SECOND > 0, 2, 1), 0)
        filled = np.diff(at) > 0
        mark[at[1:][filled] - 1] = 3
        letters = self.digits[mark, tokens & ID]
        used = letters != 0
        ends = np.concatenate([[0], np.cumsum(used.sum(axis=1))])[at]
        return pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(letters[used]))


def stretches(ids: np.ndarray, at: np.ndarray, sizes: np.ndarray, starts: np.ndarray, data: np.ndarray) -> list[bytes]:
    """The bytes that each stretch of ids stands for."""
    joined = data[ragged(starts[ids], sizes[ids])].tobytes()
    ends = np.concatenate([[0], np.cumsum(sizes[ids])])[at].tolist()
    return [joined[a:b] for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def token_aligner(first_path: str, second_path: str) -> TokenAligner:
    """One aligner per pair of vocabulary files and worker process."""
    return TokenAligner(first_path, second_path)


def sums(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many flags are set in each stretch."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[at])


def _align(batches: Iterator[pa.RecordBatch], first_path: str, second_path: str) -> Iterator[pa.RecordBatch]:
    aligner, done = token_aligner(first_path, second_path), 0
    task = TaskContext.get().partitionId() << 32
    for batch in batches_of(batches, 2 << 20):
        tokens, at = aligner.align(spaced(batch["text"]))
        row = np.arange(done, done + batch.num_rows)
        second, last = tokens & SECOND > 0, tokens & LAST > 0
        ends = np.flatnonzero(last)  # the last token of the first vocabulary, then that of the second
        text = np.searchsorted(at, ends[::2], side="right") - 1
        codes = tokens[ends] & ID
        order = np.lexsort((codes[1::2], codes[::2], text))
        keys = np.stack([text, codes[::2], codes[1::2]])[:, order]
        new = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))[: keys.shape[1]])
        times = np.diff(new, append=keys.shape[1])
        text, a, b = keys[:, new]
        pairs = pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in (a, b, times)], ["a", "b", "n"])
        starts = np.searchsorted(text, np.arange(batch.num_rows + 1))
        n_groups = sums(last & second, at)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(task + row // BLOCK_ROWS), pa.array((row % BLOCK_ROWS).astype(np.int32)), batch["doc_id"],
                pa.array(sums(~second, at)), pa.array(sums(second, at)), pa.array(n_groups), pa.array(n_groups),
                aligner.written(tokens, at), pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pairs),
            ],
            [c.split()[0] for c in "block,slot,doc_id,n_a,n_b,n_groups,n_links,groups,links".split(",")],
        )
        done += batch.num_rows


def align_tokens(docs: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """Groups and links between both vocabularies' tokens of every whole text.

    ``docs`` needs doc_id and text; other columns are ignored. Texts are read with
    a space in front. Returns doc_id, n_a and n_b (tokens by either vocabulary),
    n_groups, n_links, groups (written as ``a1,a2|b1;a3|b2,b3``), links (each
    linked pair of ids and how often the text has it), and the row's place (block
    and slot) in the bitmaps of ``link_scores``. A null or empty text, or one that
    a vocabulary cannot give back byte for byte, has no tokens.

    Store the result before its places are used: they hold for one run over the rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_column().alias("text"))
    return texts.mapInArrow(partial(_align, first_path=first_path, second_path=second_path), ALIGNED)


def merged(keys: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bitmap words of equal keys joined by OR, in the order of the keys' rows."""
    order = np.lexsort(keys[::-1])
    keys, words = keys[:, order], words[order]
    new = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))[: keys.shape[1]])
    return keys[:, new], np.bitwise_or.reduceat(words, new) if len(words) else words


BITMAPS = "a int, b int, block long, bits binary, n_docs long, n_links long"


def _bitmap_rows(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One row for each pair and block: its bitmap words as (plane and place, word) pairs.

    Plane 0 tells which documents have the pair, plane k > 0 holds bit k - 1 of how many more times.
    """
    (a, b, block, place), words = merged(np.concatenate([k for k, _ in parts], axis=1), np.concatenate([w for _, w in parts]))
    new = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (block[1:] != block[:-1]))[: len(a)])
    plane = place >> 16
    bits = np.bitwise_count(words).astype(np.int64)
    n_docs = np.add.reduceat(bits * (plane == 0), new)
    n_links = np.add.reduceat(bits << np.maximum(plane - 1, 0), new)
    flat = np.stack([place.astype(np.uint32), words], axis=1)
    ends = np.append(new, len(a)).astype(np.int32) * 8
    binary = pa.BinaryArray.from_buffers(pa.binary(), len(new), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(flat))])
    return pa.RecordBatch.from_arrays(
        [pa.array(a[new].astype(np.int32)), pa.array(b[new].astype(np.int32)), pa.array(block[new]), binary, pa.array(n_docs), pa.array(n_links)],
        [c.split()[0] for c in BITMAPS.split(", ")],
    )


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, held = [], 0
    for batch in batches_of(batches):
        pairs = batch["links"].flatten()
        if not len(pairs):
            continue
        a, b, n = (pairs.field(k).to_numpy().astype(np.int64) for k in range(3))
        sizes = batch["links"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        block, slot = (np.repeat(batch[c].to_numpy().astype(np.int64), sizes) for c in ("block", "slot"))
        more = n - 1
        for plane in range(1 + int(more.max()).bit_length()):
            has = more >> (plane - 1) & 1 > 0 if plane else np.ones(len(n), bool)
            keys = np.stack([a, b, block, plane << 16 | slot >> 5])[:, has]
            parts.append(merged(keys, (np.uint32(1) << (slot & 31).astype(np.uint32))[has]))
            held += len(parts[-1][1])
        if held > MOST_WORDS:
            yield _bitmap_rows(parts)
            parts, held = [], 0
    if parts:
        yield _bitmap_rows(parts)


def pair_bitmaps(aligned: DataFrame) -> DataFrame:
    """The documents of each linked pair of ids, by blocks: a, b, block, bits, n_docs and n_links."""
    return aligned.select("block", "slot", "links").mapInArrow(_bitmaps, BITMAPS)


def pair_counts(bitmaps: DataFrame) -> DataFrame:
    """Over all documents: a, b, n_docs, n_links, and whether no other a is linked more often with b."""
    counts = bitmaps.groupBy("a", "b").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_links").alias("n_links"))
    return counts.withColumn("best", F.col("n_links") == F.max("n_links").over(Window.partitionBy("b")))


SCORES = "block long, slot int, n_best long, n_lone long, count_sum long"


def _scores(table: pa.Table) -> pa.Table:
    """Adds up what a block's bitmaps bring to each of its documents."""
    bits = table["bits"].combine_chunks()
    sizes = np.diff(text_bytes(bits)[1]) // 8
    place, words = text_bytes(bits)[0].view(np.uint32).reshape(-1, 2).T
    weight = np.int64(1) << np.maximum((place >> 16).astype(np.int64) - 1, 0)
    first = (place & 0xFFFF).astype(np.int64) << 5
    brings = [np.repeat(table[c].to_numpy().astype(np.int64), sizes) * weight for c in ("best", "lone", "n_links")]
    totals = np.zeros((3, BLOCK_ROWS), np.int64)
    for bit in range(32):
        has = np.flatnonzero(words >> np.uint32(bit) & 1)
        for total, value in zip(totals, brings):
            np.add.at(total, first[has] + bit, value[has])
    slots = np.flatnonzero(totals[2])
    columns = [np.full(len(slots), table["block"][0].as_py()), slots.astype(np.int32), *totals[:, slots]]
    return pa.table(columns, names=[c.split()[0] for c in SCORES.split(", ")])


def link_scores(aligned: DataFrame) -> DataFrame:
    """Adds to each stored row of ``align_tokens`` how usual its links are in the whole collection.

    n_best counts links whose first id is, of all, the one most often linked with
    their second id (ties included), n_lone links of pairs that no other document
    has, and count_sum adds up how often each link's pair is linked anywhere. Rows
    without links have zeros.
    """
    bitmaps = store(pair_bitmaps(aligned), "link-bitmaps")
    counts = store(pair_counts(bitmaps), "link-counts").select("a", "b", "best", (F.col("n_docs") == 1).alias("lone"), "n_links")
    scored = bitmaps.select("a", "b", "block", "bits").join(counts, ["a", "b"]).drop("a", "b")
    scores = scored.groupBy("block").applyInArrow(_scores, SCORES)
    names = ("n_best", "n_lone", "count_sum")
    return aligned.join(scores, ["block", "slot"], "left").fillna(0, names)
