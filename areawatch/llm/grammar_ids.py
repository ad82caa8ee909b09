"""Token-id shards compressed with a Re-Pair grammar.

The ids of neighbouring documents form a block. Frequent pairs of symbols in it
are replaced by new symbols, again and again; the block stores the rules, how
many ids each symbol expands to, and the shortened sequence. One document, or
one id of it, is decoded without expanding the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areawatch.llm.tables import batches_of, in_key_order, store, text_column
from areawatch.llm.tokenize import piece_encoder
from areawatch.llm.words import ragged

#: Ids that a block holds before the next one is begun.
BLOCK_IDS = 1_000_000
#: A pair is replaced while it occurs this often. A rule takes as much room as four symbols.
LEAST_COUNT = 8
#: Symbols that are packed into bits at a time; a multiple of 8, so that every part ends with a whole byte.
PACKED_AT_ONCE = 1 << 16

BLOCK_SCHEMA = (
    "part int, start_in_part long, n_ids long, doc_ids binary, doc_ids_null binary, doc_tokens binary, doc_symbols binary, "
    "first_rule long, rules binary, expansion binary, n_symbols long, width int, symbols binary"
)


@dataclass
class Grammar:
    """A sequence of symbols; symbol ``first_rule + k`` stands for the pair ``rules[k]``."""

    first_rule: int
    rules: np.ndarray
    expansion: np.ndarray
    symbols: np.ndarray

    def lengths(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each symbol expands to."""
        rule = symbols.astype(np.int64) - self.first_rule
        return np.where(rule < 0, 1, self.expansion[np.maximum(rule, 0)] if len(self.expansion) else 1)

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that ``symbols`` stand for."""
        symbols = symbols.astype(np.int64)
        while len(at := np.flatnonzero(symbols >= self.first_rule)):
            pairs = self.rules[symbols[at] - self.first_rule]
            symbols[at] = pairs[:, 0]
            symbols = np.insert(symbols, at + 1, pairs[:, 1])
        return symbols.astype(np.uint32)

    def id_at(self, symbols: np.ndarray, position: int) -> int:
        """The id at ``position`` of the expansion of ``symbols``, found by expansion lengths."""
        while True:
            ends = np.cumsum(self.lengths(symbols))
            k = int(np.searchsorted(ends, position, side="right"))
            if symbols[k] < self.first_rule:
                return int(symbols[k])
            position -= int(ends[k - 1]) if k else 0
            symbols = self.rules[int(symbols[k]) - self.first_rule]


def compress(ids: np.ndarray, bounds: np.ndarray, least: int = LEAST_COUNT) -> tuple[Grammar, np.ndarray]:
    """The grammar of ``ids``, and where the documents that start at ``bounds`` start in its symbols.

    Each round replaces pairs that occur ``least`` times or more, the most frequent
    first, until none is left. A symbol is only ever the left or only the right
    part of a round's pairs, so that replaced pairs cannot overlap; a pair of equal
    symbols has its symbol for itself and is replaced from left to right. No pair
    spans two documents.
    """
    symbols, bounds = ids.astype(np.int64), np.asarray(bounds, np.int64)
    first_rule = int(symbols.max(initial=0)) + 1
    rules, expansion, known = [np.zeros((0, 2), np.int64)], np.zeros(0, np.int64), first_rule
    last = np.zeros(len(symbols), bool)  # ends its document
    last[bounds[bounds > 0] - 1] = last[-1:] = True
    rare = last.copy()  # forms no frequent pair with the next symbol; this changes only where a symbol is replaced
    while True:
        at = np.flatnonzero(~rare)
        keys = symbols[at] * known + symbols[at + 1]
        often, chosen = _frequent_pairs(keys, known, least)
        rare[at[~often]] = True
        if not len(chosen):
            break
        pairs = np.stack([chosen // known, chosen % known], axis=1)
        lefts, rights = np.zeros(known, bool), np.zeros(known, bool)
        lefts[pairs[:, 0]] = rights[pairs[:, 1]] = True
        fits = np.flatnonzero(often & lefts[symbols[at]] & rights[symbols[at + 1]])
        at, keys = at[fits], keys[fits]
        order = np.argsort(chosen)
        slot = np.minimum(np.searchsorted(chosen[order], keys), len(chosen) - 1)
        hit = chosen[order][slot] == keys
        at, rule = at[hit], order[slot[hit]]
        # Only pairs of equal symbols stand one place apart: of these every second one counts.
        place = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, place, 0))
        apart = (place - run) % 2 == 0
        at, rule = at[apart], rule[apart]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols[at], last[at] = known + rule, last[at + 1]
        before = at[at > 0] - 1
        changed = np.concatenate([at, np.where(keep[before], before, before - 1)])
        rare[changed] = last[changed]
        bounds = bounds - np.searchsorted(at + 1, bounds)
        symbols, last, rare = symbols[keep], last[keep], rare[keep]
        lengths = np.concatenate([np.ones(first_rule, np.int64), expansion])
        expansion = np.concatenate([expansion, lengths[pairs].sum(axis=1)])
        rules.append(pairs)
        known += len(pairs)
    return Grammar(first_rule, np.concatenate(rules), expansion, symbols), bounds


def _frequent_pairs(keys: np.ndarray, known: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Which places may hold a frequent pair, and those pairs none of whose symbols is left in one and right in another.

    A pair's key is its left symbol times ``known`` plus its right one.
    """
    slots = 1 << 18
    hashed = (keys * 0x9E3779B1 >> 16) & (slots - 1)
    often = (np.bincount(hashed, minlength=slots) >= least)[hashed]
    distinct, counts = np.unique(keys[often], return_counts=True)
    # Of overlapping equal pairs every second one can be replaced.
    counts = np.where(distinct // known == distinct % known, (counts + 1) // 2, counts)
    distinct = distinct[counts >= least][np.argsort(-counts[counts >= least], kind="stable")]
    side: dict[int, int] = {}
    chosen = []
    for key, a, b in zip(distinct.tolist(), (distinct // known).tolist(), (distinct % known).tolist()):
        if a == b:
            if a not in side:
                side[a] = 2
                chosen.append(key)
        elif side.get(a, 0) == 0 and side.get(b, 1) == 1:
            side[a], side[b] = 0, 1
            chosen.append(key)
    return often, np.array(chosen, np.int64)


def packed(symbols: np.ndarray, width: int) -> bytes:
    """The symbols in ``width`` bits each."""
    parts = [
        np.packbits((symbols[k : k + PACKED_AT_ONCE, None] >> np.arange(width) & 1).astype(np.uint8)).tobytes()
        for k in range(0, len(symbols), PACKED_AT_ONCE)
    ]
    return b"".join(parts)


def unpacked(data: bytes, n: int, width: int) -> np.ndarray:
    """The first ``n`` symbols of ``width`` bits each."""
    found, step = np.zeros(n, np.int64), PACKED_AT_ONCE * width // 8
    for k in range(0, n, PACKED_AT_ONCE):
        part = np.frombuffer(data, np.uint8)[k * width // 8 :][:step]
        some = min(PACKED_AT_ONCE, n - k)
        found[k : k + some] = np.unpackbits(part, count=some * width).reshape(some, width) @ (1 << np.arange(width))
    return found


def _blocks(batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int, block_ids: int) -> Iterator[pa.RecordBatch]:
    encoder, start, part = piece_encoder(tokenizer_path), 0, None
    for batch in batches_of(batches):
        ids, at = encoder.encode(batch["text"])
        tokens = np.diff(at) + 1
        ends = np.cumsum(tokens)
        whole = np.full(ends[-1], end_id, np.uint32)
        whole[ragged(ends - tokens, tokens - 1)] = ids
        parts = batch["part"].to_numpy()
        group = np.cumsum(np.concatenate([[0], parts[1:] != parts[:-1]])) * (ends[-1] // block_ids + 1) + (ends - 1) // block_ids
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        rows = []
        for a, b in zip(first, np.append(first[1:], len(group))):
            if part != parts[a]:
                part, start = int(parts[a]), 0
            low, high = ends[a] - tokens[a], ends[b - 1]
            grammar, bounds = compress(whole[low:high], np.concatenate([[0], np.cumsum(tokens[a:b])]))
            width = (grammar.first_rule + len(grammar.rules) - 1).bit_length() or 1
            keys = batch["doc_id"].slice(a, b - a)
            rows.append(
                {
                    "part": part, "start_in_part": start, "n_ids": int(high - low),
                    "doc_ids": keys.fill_null(0).to_numpy().tobytes(), "doc_ids_null": keys.is_null().to_numpy(zero_copy_only=False).tobytes(),
                    "doc_tokens": tokens[a:b].astype(np.int64).tobytes(), "doc_symbols": np.diff(bounds).astype(np.int64).tobytes(),
                    "first_rule": grammar.first_rule, "rules": grammar.rules.astype(np.uint32).tobytes(),
                    "expansion": grammar.expansion.astype(np.uint32).tobytes(), "n_symbols": len(grammar.symbols), "width": width,
                    "symbols": packed(grammar.symbols, width),
                }
            )
            start += int(high - low)
        yield pa.RecordBatch.from_pylist(rows, schema=_BLOCK_ARROW)


_BLOCK_ARROW = pa.schema(
    [(n, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in BLOCK_SCHEMA.split(", "))]
)


def write_id_shards(docs: DataFrame, tokenizer_path: str, end_id: int, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Encode every text, end it with ``end_id`` and store the ids as compressed blocks.

    ``docs`` needs doc_id and text; other columns are ignored. Blocks follow
    ascending doc_id (null first; equal ids by text), a null text is empty, and
    a document is never split. Returns the stored blocks.
    """
    ordered = in_key_order(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_column().alias("text")))
    encode = partial(_blocks, tokenizer_path=tokenizer_path, end_id=end_id, block_ids=block_ids)
    return store(ordered.select("part", "doc_id", "text").mapInArrow(encode, BLOCK_SCHEMA), "id-shards")


def read_block(row: dict) -> tuple[Grammar, np.ndarray, np.ndarray, np.ndarray]:
    """A stored block's grammar, its documents' ids, and their lengths in tokens and in symbols."""
    rules = np.frombuffer(row["rules"], np.uint32).reshape(-1, 2).astype(np.int64)
    symbols = unpacked(row["symbols"], row["n_symbols"], row["width"])
    grammar = Grammar(row["first_rule"], rules, np.frombuffer(row["expansion"], np.uint32).astype(np.int64), symbols)
    keys = np.ma.masked_array(np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["doc_ids_null"], bool))
    return grammar, keys, np.frombuffer(row["doc_tokens"], np.int64), np.frombuffer(row["doc_symbols"], np.int64)


def decode_document(row: dict, k: int) -> np.ndarray:
    """The ids of a block's document number ``k``; only its own symbols are expanded."""
    grammar, _, _, lengths = read_block(row)
    start = int(lengths[:k].sum())
    return grammar.expand(grammar.symbols[start : start + int(lengths[k])])


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches_of(batches):
        for row in batch.to_pylist():
            grammar, keys, tokens, _ = read_block(row)
            ids = grammar.expand(grammar.symbols)
            ends = np.cumsum(tokens)
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array(np.full(len(tokens), row["part"], np.int32)),
                    "doc_id": pa.array(keys.data, mask=np.array(keys.mask)),
                    "start_in_part": pa.array(row["start_in_part"] + ends - tokens),
                    "n_tokens": pa.array(tokens),
                    "ids": pa.array([ids[e - n : e].tobytes() for e, n in zip(ends, tokens)], pa.binary()),
                }
            )


def read_id_shards(blocks: DataFrame) -> DataFrame:
    """Decode stored blocks: doc_id, start (ids of all documents before), n_tokens, ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    docs = blocks.mapInArrow(_decoded, "part int, doc_id long, start_in_part long, n_tokens long, ids binary")
    return docs.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"
    )
