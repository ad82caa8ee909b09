"""Exact token ids of whole texts, encoding each distinct piece of text once.

A text is cut at single white space, where the vocabularies' split patterns
start a new token whatever stands around. The pieces recur, so the tokenizers
library is asked once for each distinct piece that a worker meets, and a text's
ids are those of its pieces, one after the other.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa

from areawatch.llm.words import byte_strings, ragged, text_bytes

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: White space, or the first byte of a character that may be white space.
_MAYBE_SPACE = _SPACE.copy()
_MAYBE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True

#: Characters of white space beyond ASCII have two bytes after 0xC2 or three after one of these.
_LONG_SPACE = np.zeros(256, bool)
_LONG_SPACE[[0xE1, 0xE2, 0xE3]] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_STOP = np.zeros(256, bool)
_STOP[[44, 46]] = True

#: Distinct pieces that a worker remembers before it starts afresh.
REMEMBERED_PIECES = 1_500_000


def piece_bounds(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their tokens; text starts ``at`` included.

    A single space goes with the word after it, any other single white space
    stands alone. Longer runs of white space are not cut. A comma or full stop
    after an ASCII letter starts a piece, which keeps the distinct ones few.
    The cuts also hold for every text that ends earlier.
    """
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 4:
        single = _SPACE[data]
        single[1:] &= ~_SPACE[data[:-1]]
        single[:-1] &= ~_MAYBE_SPACE[data[1:]]
        single[2:] &= data[:-2] != 0xC2
        single[3:] &= ~_LONG_SPACE[data[:-3]]
        cut[:-1] = single
        cut[1:] |= single & (data != 32)
        cut[1:-1] |= _LETTER[data[:-1]] & _STOP[data[1:]]
    cut[at] = True
    return np.flatnonzero(cut)


class PieceTable:
    """Remembers a run of numbers for each distinct piece of text.

    ``learn`` gets new pieces and yields some of them, the numbers of all these
    in one array, and where each one's numbers end in it. Pieces are known by
    their 128-bit hash, which takes a tenth of the memory of the pieces themselves.
    ``bounds`` says where texts are cut into pieces.
    """

    def __init__(
        self, learn: Callable[[list[str]], Iterable[tuple[list[str], np.ndarray, np.ndarray]]], kind: type,
        bounds: Callable[[np.ndarray, np.ndarray], np.ndarray] = piece_bounds,
    ):
        self.learn, self.kind, self.bounds = learn, kind, bounds
        self._forget()

    def _forget(self) -> None:
        self.keys, self.checks = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.values = np.zeros(0, self.kind)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each hash, and whether it is known."""
        if not len(self.keys):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        slots = np.minimum(np.searchsorted(self.keys, hashes[:, 0]), len(self.keys) - 1)
        return slots, (self.keys[slots] == hashes[:, 0]) & (self.checks[slots] == hashes[:, 1])

    def _remember(self, pieces: list[str]) -> None:
        learnt, values, lengths = [], [self.values], []
        for some, numbers, ends in self.learn(pieces):
            learnt += some
            values.append(numbers.astype(self.kind))
            lengths.append(np.diff(ends, prepend=0))
        new = piece_hashes([p.encode() for p in learnt])
        sizes = np.concatenate(lengths)
        starts = len(self.values) + np.cumsum(sizes) - sizes
        order = np.argsort(new[:, 0], kind="stable")
        at = np.searchsorted(self.keys, new[order, 0])
        self.keys, self.checks = np.insert(self.keys, at, new[order, 0]), np.insert(self.checks, at, new[order, 1])
        self.starts, self.lengths = np.insert(self.starts, at, starts[order]), np.insert(self.lengths, at, sizes[order])
        self.values = np.concatenate(values)

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' numbers in one array, and where each text's start (one more at the end)."""
        data, at = text_bytes(texts)
        bounds = self.bounds(data, at)
        pieces = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
        )
        coded = pieces.dictionary_encode()
        distinct = byte_strings(coded.dictionary)
        if len(self.keys) + len(distinct) > REMEMBERED_PIECES:
            self._forget()
        hashes = piece_hashes(distinct)
        slots, known = self._find(hashes)
        if not known.all():
            self._remember([distinct[k].decode() for k in np.flatnonzero(~known)])
            slots, _ = self._find(hashes)
        slots = slots[coded.indices.to_numpy()]
        lengths = self.lengths[slots].astype(np.int64)
        before = np.concatenate([[0], np.cumsum(lengths)])
        return self.values[ragged(self.starts[slots], lengths)], before[np.searchsorted(bounds, at)]


def piece_hashes(pieces: list[bytes]) -> np.ndarray:
    """A 128-bit hash of each piece, in two columns."""
    from xxhash import xxh3_128_digest

    return np.frombuffer(b"".join(map(xxh3_128_digest, pieces)), np.uint64).reshape(-1, 2)


class PieceEncoder:
    """Encodes text columns with one vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special and not t.normalized}
        self.mark, self.mark_id = next(iter(special.items()), (None, None))
        self.table = PieceTable(self._ids, np.uint32)

    def _ids(self, pieces: list[str]) -> Iterable[tuple[list[str], np.ndarray, np.ndarray]]:
        """Pieces are encoded in groups, with a special token between them."""
        plain = [p for p in pieces if self.mark and self.mark not in p]
        for start in range(0, len(plain), 64):
            group = plain[start : start + 64]
            ids = np.array(self.tokenizer.encode_batch_fast([self.mark.join(group)], add_special_tokens=False)[0].ids, np.uint32)
            breaks = np.flatnonzero(ids == self.mark_id)
            yield group, ids[ids != self.mark_id], np.append(breaks, len(ids)) - np.arange(len(group))
        for piece in pieces:
            if not self.mark or self.mark in piece:
                ids = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, np.uint32)
                yield [piece], ids, np.array([len(ids)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and where each text's ids start (one more at the end)."""
        return self.table.look_up(texts)


@lru_cache(maxsize=4)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per vocabulary file and worker process."""
    return PieceEncoder(path)
