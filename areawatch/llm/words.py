"""Words and pieces of whole text columns as flat arrays.

A column of texts is handled as one byte buffer with offsets. NumPy finds the
boundaries and Arrow looks up the pieces, so no Python object is made per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_UPPER = np.arange(65, 91)


def _letters_digits() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for low, high in ((0x30, 0x3A), (0x61, 0x7B), (0x80, 0x100)):
        table[low:high] = np.arange(low, high)
    table[_UPPER] = _UPPER + 32
    return table


#: Lower-cased ASCII letters, digits and every byte of other characters; 0 stands between words.
WORD_BYTES = _letters_digits()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one buffer, and where each text starts (one more at the end)."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def spans_to_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte strings data[start:end] as an Arrow array; the spans may not overlap."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    packed = data[ragged(starts, lengths)] if offsets[-1] != len(data) else data
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(packed))])


def byte_strings(values: pa.Array) -> list[bytes]:
    """A binary array as Python byte strings, faster than ``to_pylist``."""
    data, at = text_bytes(values)
    data, at = data.tobytes(), at.tolist()
    return [data[a:b] for a, b in zip(at, at[1:])]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of each span, one span after the other."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return np.zeros(0, np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)


def split_words(texts: pa.Array, table: np.ndarray = WORD_BYTES) -> tuple[pa.Array, np.ndarray]:
    """Every word of every text, and where each text's words start (one more at the end).

    ``table`` maps a byte to the byte it counts as, or to 0 between words.
    """
    data, at = text_bytes(texts)
    mapped = table[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = mapped != 0
    edge = inside[1:] != inside[:-1]
    new_text = np.zeros(len(data) + 1, bool)
    new_text[at] = True
    starts = np.flatnonzero(inside[1:] & (edge | new_text))
    ends = np.flatnonzero(inside[:-1] & (edge | new_text))
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(mapped[mapped != 0])])
    return words, np.searchsorted(starts, at)
