"""Fingerprints of documents that add up from their passages.

Each passage of a text is hashed to a wide vector and the vectors are added
modulo 2 to the power 32. The sum does not depend on the passages' order, and a
passage is put in or taken out by adding or subtracting its vector. The entries
are plus or minus one, so the length of the difference of two sums tells how
many passages two texts do not share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areawatch.llm.tables import batches_of, in_key_order, text_column

LANES = 256
#: One word in so many ends a passage; so does every line end.
WORDS_PER_PASSAGE = 8


def passages(text: bytes) -> list[bytes]:
    """Cut a text into passages whose bounds depend on the words beside them only.

    Paragraphs end with their line. Inside a paragraph, a passage ends after a
    space if the four bytes before it hash to a low value,
    so an edit changes the passages around it and leaves the others alone.
    """
    if len(text) < 8:
        return [text] if text else []
    data = np.frombuffer(text, np.uint8)
    spaces = np.flatnonzero(data[4:] == 32) + 4
    tail = sum(data[spaces - k].astype(np.uint32) << np.uint32(8 * (k - 1)) for k in range(1, 5))
    chosen = spaces[((tail * np.uint32(0x9E3779B1)) >> np.uint32(16)) < 65536 // WORDS_PER_PASSAGE]
    cuts = np.union1d(chosen, np.flatnonzero(data == 10)) + 1
    bounds = [0, *cuts[cuts < len(text)].tolist(), len(text)]
    return [text[a:b] for a, b in zip(bounds, bounds[1:])]


def passage_vectors(parts: list[bytes]) -> np.ndarray:
    """A row of plus and minus ones for each passage."""
    from xxhash import xxh3_128_digest

    seeds = np.frombuffer(b"".join(map(xxh3_128_digest, parts)), np.uint64).reshape(-1, 2)
    steps = np.arange(1, LANES // 64 + 1, dtype=np.uint64)
    mixed = seeds[:, :1] + steps * (seeds[:, 1:] | np.uint64(1))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    bits = np.unpackbits(np.ascontiguousarray(mixed).view(np.uint8).reshape(len(parts), -1), axis=1)
    return bits.astype(np.int8) * 2 - 1


def fingerprint(text: bytes) -> np.ndarray:
    """The sum of a text's passage vectors; all zero for an empty text."""
    total = np.zeros(LANES, np.uint32)
    parts = passages(text)
    for k in range(0, len(parts), 4096):
        total += passage_vectors(parts[k : k + 4096]).sum(axis=0, dtype=np.int64).astype(np.uint32)
    return total


def insert(total: np.ndarray, passage: bytes) -> np.ndarray:
    """The fingerprint after ``passage`` is put in."""
    return total + passage_vectors([passage])[0].astype(np.uint32)


def delete(total: np.ndarray, passage: bytes) -> np.ndarray:
    """The fingerprint after ``passage`` is taken out."""
    return total - passage_vectors([passage])[0].astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of passages in common, 0 to 1; 1 for equal fingerprints."""
    x, y = a.astype(np.int32).astype(np.float64), b.astype(np.int32).astype(np.float64)
    size = x @ x + y @ y
    return 1.0 if not size else float(np.clip(2 * (x @ y) / size, 0.0, 1.0))


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in batches_of(batches):
        rows = []
        for part, borrowed, doc_id, text in zip(*(batch[c].to_pylist() for c in ("part", "borrowed", "doc_id", "text"))):
            row = (part, borrowed, doc_id, text, fingerprint(text.encode()))
            if held and held[0] == part and not held[1]:
                rows.append(_compared(held, row))
            held = row
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _compared(row: tuple, following: tuple) -> dict:
    _, _, doc_id, text, total = row
    other = edited(text, following[3]).encode()
    changed = fingerprint(other)
    return {
        "doc_id": doc_id,
        "n_chars": len(text),
        "edited_sha256": hashlib.sha256(other).hexdigest(),
        "fingerprint": total.tobytes().hex(),
        "edited_fingerprint": changed.tobytes().hex(),
        "near_edited": likeness(total, changed),
        "near_next": likeness(total, following[4]),
    }


HASHED_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare it with the next text.

    ``docs`` needs doc_id and text; other columns are ignored and a null text is
    empty. Documents follow each other by doc_id (null first; equal ids by text),
    the first comes after the last. The edited copy takes its last quarter from
    the start of the next text. Fingerprints are hexadecimal.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_column().alias("text"))
    ordered = in_key_order(texts, with_next=True)
    return ordered.select("part", "borrowed", "doc_id", "text").mapInArrow(_hashed, HASHED_SCHEMA)
