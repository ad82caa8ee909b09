"""Encoding with, and decoding from, a sentencepiece BPE vocabulary in rounds over flat arrays.

The symbols of all words stand in one NumPy array. Each round finds every
word's best pair, merges all its places from left to right and closes the gaps,
until no pair is left. Texts are cut where no piece of the vocabulary reaches
across, so a worker encodes each distinct word once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from areawatch.llm.tables import batches_of, text_column
from areawatch.llm.tokenize import PieceTable
from areawatch.llm.words import byte_strings, ragged

SPACE = "▁"
NO_RANK = np.iinfo(np.int32).max
#: Words of more symbols also merge pairs that are the best far and wide, not only the word's best.
LONG_WORD = 64
UNKNOWN_TEXT = " ⁇ "


class PieceMerger:
    """Merges characters into the pieces of a sentencepiece BPE model.

    The model must keep texts as they are (no normalisation but the space in
    front) and spell unknown characters in bytes; others raise ValueError.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        names = [model.id_to_piece(i) for i in ids]
        in_bytes = [i for i in ids if model.is_byte(i)]
        plain = {names[i]: i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        if len(in_bytes) != 256 or model.decode(model.encode(" A  Ａ\n")) != " A  Ａ\n":
            raise ValueError(f"{path} does not spell unknown characters in bytes, or changes texts")
        self.byte_ids = np.array(sorted(in_bytes, key=lambda i: names[i]), np.int64)
        self._set_ranks(model, plain)
        self._set_characters(plain)
        self._set_pairs(plain)
        self._set_joins(plain)
        self._set_bytes(model, names)
        self.one_at_a_time = np.zeros(len(names) + 1, bool)
        self._find_late_pieces([p for p in plain if len(p) > 1 and self.rank[plain[p]] != NO_RANK])
        self.table = PieceTable(self._ids, np.uint16 if len(names) < 65536 else np.uint32, self.word_bounds)

    def _set_ranks(self, model, plain: dict[str, int]) -> None:
        """The order in which pieces are merged; runs of spaces share the last place."""
        scores = {i: model.get_score(i) for i in plain.values()}
        spaces = {i for p, i in plain.items() if not p.strip(SPACE)}
        order = sorted((i for i in scores if i not in spaces), key=lambda i: -scores[i])
        tied = any(scores[a] == scores[b] for a, b in zip(order, order[1:]))
        if tied or any(p.startswith(SPACE * 2) and i not in spaces for p, i in plain.items()) or (
            order and max((scores[i] for i in spaces if i != plain[SPACE]), default=-np.inf) >= scores[order[-1]]
        ):
            raise ValueError("only runs of spaces may share a score, and they must come last")
        self.rank = np.full(model.vocab_size() + 1, NO_RANK, np.int64)
        self.rank[order] = np.arange(len(order))
        self.space = plain[SPACE]
        self.space_runs = {len(p): i for p, i in plain.items() if i in spaces}

    def _set_characters(self, plain: dict[str, int]) -> None:
        """The id of each character that is a piece of its own; the last id stands for all others."""
        missing = {c for p in plain for c in p} - plain.keys()
        if missing:
            raise ValueError(f"{len(missing)} characters occur in pieces only")
        self.other = len(self.rank) - 1
        self.characters = np.full(0x110000, self.other, np.int32)
        for piece, i in plain.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        self.characters[32] = self.space

    def _set_pairs(self, plain: dict[str, int]) -> None:
        """Every pair of pieces that makes another one."""
        pairs = {}
        for piece, i in plain.items():
            if self.rank[i] != NO_RANK:
                for k in range(1, len(piece)):
                    left, right = plain.get(piece[:k]), plain.get(piece[k:])
                    if left is not None and right is not None:
                        pairs[left << 32 | right] = i
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ids = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)

    def _set_joins(self, plain: dict[str, int]) -> None:
        """Which bytes stand side by side in a piece; texts can be cut between all others."""
        self.joined = np.zeros((256, 256), bool)
        for piece in plain:
            data = np.frombuffer(piece.replace(SPACE, " ").encode(), np.uint8)
            self.joined[data[:-1], data[1:]] = True
        mark = SPACE.encode()  # may stand for a space in a text
        self.joined[:, mark[0]] = self.joined[mark[-1], :] = True
        self.joined[:, 0x80:0xC0] = True

    def _set_bytes(self, model, names: list[str]) -> None:
        """What each id reads as."""
        texts = [
            b"" if model.is_control(i) else UNKNOWN_TEXT.encode() if model.is_unknown(i) else name.replace(SPACE, " ").encode()
            for i, name in enumerate(names)
        ]
        for value, i in enumerate(self.byte_ids.tolist()):
            texts[i] = bytes([value])
        self.is_byte = np.isin(np.arange(len(names)), self.byte_ids)
        self.spaced = np.array([name.startswith(SPACE) for name in names])
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(texts), np.uint8)

    def _find_late_pieces(self, pieces: list[str]) -> None:
        """Marks pieces that are merged on the way to one of a better rank.

        Merging these may bring forward other pairs, so only one is merged at a time.
        """
        self.one_at_a_time[:] = True
        late = np.zeros_like(self.one_at_a_time)
        for parts, merged in self._rounds(*self._symbols(pieces)):
            for part in parts:
                late[part[(self.rank[part] > self.rank[merged]) & np.isin(part, self.pair_ids)]] = True
        self.one_at_a_time = late

    def word_bounds(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where texts can be cut without changing their tokens; text starts ``at`` included."""
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = ~self.joined[data[:-1], data[1:]]
        cut[at] = True
        return np.flatnonzero(cut)

    def _symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each character's id, its word and its place."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        return self.characters[points].astype(np.int64), word, np.arange(len(points))

    def _rounds(self, ids: np.ndarray, word: np.ndarray, place: np.ndarray) -> Iterator[tuple]:
        """Merges until no pair is left; yields each round's parts and pieces, at last (ids, places)."""
        done = []
        while len(ids):
            keys = ids[:-1] << 32 | ids[1:]
            found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            fits = (self.pair_keys[found] == keys) & (word[:-1] == word[1:])
            merged = self.pair_ids[found]
            rank = np.append(np.where(fits, self.rank[merged], NO_RANK), NO_RANK)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(starts, append=len(word))
            best = np.minimum.reduceat(rank, starts)
            open_words = best < NO_RANK
            least = np.repeat(best, lengths)
            if lengths.max() > LONG_WORD:
                least = np.maximum(least, self._best_around(rank))
            hit = (rank <= least) & (rank < NO_RANK)
            # In a row of overlapping pairs every second one is merged, counted from the left,
            # once nothing can reach the first.
            at = np.arange(len(rank))
            first = np.maximum.accumulate(np.where(np.diff(rank, prepend=-1) != 0, at, 0))
            hits = np.flatnonzero(hit & hit[first] & ((at - first) % 2 == 0))
            late = self.one_at_a_time[merged[hits]]
            if late.any():
                hits = hits[~late | (np.diff(word[hits], prepend=-1) != 0)]
            if len(hits):
                yield (ids[hits], ids[hits + 1]), merged[hits]
            keep = np.ones(len(ids), bool)
            keep[hits + 1] = False
            ids = ids.copy()
            ids[hits] = merged[hits]
            active = np.repeat(open_words, lengths)
            done.append((ids[keep & ~active], place[keep & ~active]))
            keep &= active
            ids, word, place = ids[keep], word[keep], place[keep]
        self.result = tuple(map(np.concatenate, zip(*done))) if done else (ids, place)

    def _best_around(self, rank: np.ndarray) -> np.ndarray:
        """The least rank among the pairs around each one, farther than a piece can reach.

        Until a pair that is least there is merged, nothing can reach it: another
        merge comes nearer only as a growing piece, which ends before.
        """
        reach = 1
        ahead = rank
        while reach <= self.sizes.max():
            ahead = np.minimum(ahead, np.append(ahead[reach:], np.full(min(reach, len(ahead)), NO_RANK))[: len(ahead)])
            reach *= 2
        behind = np.concatenate([np.full(min(reach - 1, len(ahead)), NO_RANK), ahead])[: len(ahead)]
        # The first places have no full window behind them; they take the least rank from the start.
        behind[: reach - 1] = np.minimum.accumulate(rank)[: reach - 1]
        return np.minimum(ahead, behind)

    def _join_spaces(self, ids: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Joins runs of spaces, which are merged last and from the left."""
        spaces = np.flatnonzero((ids == self.space))
        runs = np.split(spaces, np.flatnonzero((np.diff(spaces) != 1)) + 1) if len(spaces) > 1 else []
        keep = np.ones(len(ids), bool)
        ids = ids.copy()
        for run in runs:
            if len(run) > 1:
                sizes = space_sizes(len(run), frozenset(self.space_runs))
                keep[run[len(sizes) :]] = False
                ids[run[: len(sizes)]] = [self.space_runs[n] for n in sizes]
        return ids[keep], place[keep]

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids in one array, and where each word's ids end in it."""
        ids, word, place = self._symbols(words)
        for _ in self._rounds(ids, word, place):
            pass
        ids, place = self.result
        order = np.argsort(place, kind="stable")
        ids, place = ids[order], place[order]
        first = np.flatnonzero(np.diff(word, prepend=-1))
        if (ids == self.space).sum() > 1:
            # A word boundary parts two runs of spaces.
            apart = np.searchsorted(place, first)
            marks = np.full(len(apart), -1)
            ids, place = self._join_spaces(np.insert(ids, apart, marks), np.insert(place, apart, marks))
            ids, place = ids[ids >= 0], place[ids >= 0]
        spelled = np.flatnonzero(ids == self.other)
        if len(spelled):
            text = "".join(words)
            letters = [text[k].encode() for k in place[spelled].tolist()]
            times = np.ones(len(ids), np.int64)
            times[spelled] = [len(c) for c in letters]
            spots = np.repeat(ids == self.other, times)
            ids, place = np.repeat(ids, times), np.repeat(place, times)
            ids[spots] = self.byte_ids[np.frombuffer(b"".join(letters), np.uint8)]
        ends = np.cumsum([len(w) for w in words])
        return ids, np.searchsorted(place, ends)

    def _ids(self, words: list[str]) -> Iterable[tuple[list[str], np.ndarray, np.ndarray]]:
        yield (words, *self.merge(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of texts that start with the added space, and where each text's ids start (one more at the end)."""
        return self.table.look_up(texts)

    def decode(self, ids: np.ndarray, at: np.ndarray) -> list[str]:
        """The text of each stretch of ids; bytes that make no character read as U+FFFD."""
        sizes = self.sizes[ids]
        data = self.data[ragged(self.starts[ids], sizes)].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes)])[at].tolist()
        spelled = np.concatenate([[0], np.cumsum(self.is_byte[ids])])[at]
        texts = []
        for k, (a, b) in enumerate(zip(ends, ends[1:])):
            own = ids[at[k] : at[k + 1]]
            text = self._with_bytes(own) if spelled[k + 1] > spelled[k] else data[a:b].decode()
            first = np.argmax(self.sizes[own] > 0) if b > a else 0
            texts.append(text[1:] if b > a and self.spaced[own[first]] else text)
        return texts

    def _with_bytes(self, ids: np.ndarray) -> str:
        """Text of ids that hold single bytes: each run of them is read by itself."""
        sizes = self.sizes[ids]
        data = self.data[ragged(self.starts[ids], sizes)].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes)])
        in_bytes = self.is_byte[ids]
        edges = [0, *(np.flatnonzero(np.diff(in_bytes)) + 1).tolist(), len(ids)]
        return "".join(read_bytes(data[ends[a] : ends[b]]) for a, b in zip(edges, edges[1:]))


def read_bytes(data: bytes) -> str:
    """UTF-8 text in which every single byte that belongs to no character reads as U+FFFD."""
    found = []
    while data:
        try:
            found.append(data.decode())
            break
        except UnicodeDecodeError as wrong:
            found.append(data[: wrong.start].decode() + "�")
            data = data[wrong.start + 1 :]
    return "".join(found)


@lru_cache(maxsize=4096)
def space_sizes(length: int, known: frozenset[int]) -> tuple[int, ...]:
    """The lengths into which a run of spaces is joined: the leftmost pair that makes a known one, again and again."""
    sizes: list[int] = []
    for _ in range(length):
        sizes.append(1)
        while len(sizes) > 1 and sizes[-2] + sizes[-1] in known:
            last = sizes.pop()
            sizes[-1] += last
    return tuple(sizes)


@lru_cache(maxsize=2)
def piece_merger(path: str) -> PieceMerger:
    """One merger per vocabulary file and worker process."""
    return PieceMerger(path)


def spaced(column: pa.Array) -> pa.Array:
    """Each text with the space that the vocabulary puts in front; empty texts stay empty."""
    import pyarrow.compute as pc

    return pc.if_else(pc.equal(pc.binary_length(column), 0), column, pc.binary_join_element_wise("", column, " "))


def _encode(batches: Iterator[pa.RecordBatch], model_path: str) -> Iterator[pa.RecordBatch]:
    merger = piece_merger(model_path)
    for batch in batches_of(batches):
        ids, at = merger.encode(spaced(batch["text"]))
        lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids.astype(np.int32)))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "ids"])


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Ids of every whole text: doc_id and ids, as the sentencepiece library gives them.

    ``docs`` needs doc_id and text; other columns are ignored. A null or empty text
    has no ids. Each row is encoded by itself, so repeated rows stay repeated.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_column().alias("text"))
    return texts.mapInArrow(partial(_encode, model_path=model_path), "doc_id long, ids array<int>")


def _decode(batches: Iterator[pa.RecordBatch], model_path: str) -> Iterator[pa.RecordBatch]:
    merger = piece_merger(model_path)
    for batch in batches_of(batches):
        lists = batch["ids"]
        ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        texts = merger.decode(ids, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """Adds the text that a row's ids stand for; a column ``text`` is replaced, null ids give an empty text."""
    rows = encoded.drop("text")
    return rows.mapInArrow(partial(_decode, model_path=model_path), StructType([*rows.schema, StructField("text", StringType())]))
