"""Token counts of every prefix of a text.

The count after each character is found by dynamic programming, not by encoding
each prefix: the last token of a prefix is the only one that byte-pair encoding
would leave beside the last token of the prefix before it. With the counts
stored, questions about truncation and token budgets need no further encoding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areawatch.llm.tables import batches_of, text_column
from areawatch.llm.tokenize import PieceTable
from areawatch.llm.words import text_bytes

#: How a byte-level vocabulary splits text before it merges bytes.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACE_RUN = regex.compile(r"\s\s+")


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others take the characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def at_characters(text: str, counts: list[int]) -> list[int]:
    """Of the counts after 0, 1, ... bytes, those at which the text's characters end."""
    if text.isascii():
        return counts[1:]
    return [counts[at] for at in accumulate(len(c.encode()) for c in text)]


class PrefixCounter:
    """Counts the tokens of every prefix with a byte-level vocabulary of the tokenizers library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        to_byte = byte_characters()
        names = self.tokenizer.get_vocab(with_added_tokens=False)
        self.tokens = {bytes(to_byte[c] for c in name): i for name, i in names.items()}
        self.names = {i: name for name, i in names.items()}
        self.longest = [0] * 256
        for token in self.tokens:
            self.longest[token[-1]] = max(self.longest[token[-1]], len(token))
        self.word_before: tuple[bytes, list[int], list[int], list[int]] = (b"", [-1], [0], [0])
        self.stand_together: dict[tuple[int, int], bool] = {}
        self.table = PieceTable(self._steps, np.int8)

    def _together(self, a: int, b: int) -> bool:
        """Whether byte-pair encoding leaves the two tokens as they are when they meet."""
        if (known := self.stand_together.get((a, b))) is None:
            known = [t.id for t in self.model.tokenize(self.names[a] + self.names[b])] == [a, b]
            self.stand_together[a, b] = known
        return known

    def of_bytes(self, word: bytes) -> list[int]:
        """Token counts after 0, 1, ... bytes of a part of text that is never split.

        Prefixes shared with the word before are not counted again, so sorted words are quick.
        """
        before, last, begun, counts = self.word_before
        same = 0
        for a, b in zip(before, word):
            if a != b:
                break
            same += 1
        last, begun, counts = last[: same + 1], begun[: same + 1], counts[: same + 1]
        known, together, longest, one = self.tokens.get, self.stand_together.get, self.longest, begun[same]
        for end in range(same + 1, len(word) + 1):
            # Most often the last token grows or a new one begins in it.
            for start in chain(range(one, end), range(max(0, end - longest[word[end - 1]]), one)):
                token = known(word[start:end])
                if token is None:
                    continue
                if not start or together((last[start], token)) or self._together(last[start], token):
                    last.append(token)
                    begun.append(start)
                    counts.append(counts[start] + 1)
                    one = start
                    break
        self.word_before = word, last, begun, counts
        return counts

    def of_text(self, text: str) -> list[int]:
        """Token counts after 1, 2, ... characters.

        A special string is one token once it is whole; before, it reads like other text.
        """
        found: list[int] = []
        start = before = 0
        while marks := [(at, -len(s), s) for s in self.special if (at := text.find(s, start)) >= 0]:
            at, _, mark = min(marks)
            end = at + len(mark)
            counts = self.of_plain_text(text[start : end - 1])
            found += [before + n for n in counts]
            before += (counts[at - start - 1] if at > start else 0) + 1
            found.append(before)
            start = end
        return found + [before + n for n in self.of_plain_text(text[start:])]

    def of_plain_text(self, text: str) -> list[int]:
        """Token counts after 1, 2, ... characters of a text without special strings."""
        found: list[int] = []
        for part in SPLIT.findall(text):
            before = found[-1] if found else 0
            counts = self.of_bytes(part.encode())
            if part[0] == "'" and len(part) == 3 and part[1:].isalpha():
                counts = [*counts[:2], 2, counts[3]]  # "'r" is two parts, "'re" is one
            found += [before + n for n in at_characters(part, counts)]
        for run in SPACE_RUN.finditer(text):  # white space at the end of a prefix is one part
            start, end = run.span()
            before = found[start - 1] if start else 0
            found[start:end] = [before + n for n in at_characters(run[0], self.of_bytes(run[0].encode()))]
        return found

    def _steps(self, pieces: list[str]) -> Iterable[tuple[list[str], np.ndarray, np.ndarray]]:
        pieces = sorted(pieces)
        counts = [self.of_text(p) for p in pieces]
        ends = np.cumsum([len(c) for c in counts])
        flat = np.fromiter((n for c in counts for n in c), np.int64, int(ends[-1]))
        steps = np.diff(flat, prepend=0)
        steps[ends[:-1]] = flat[ends[:-1]]
        yield pieces, steps, ends


@lru_cache(maxsize=4)
def prefix_counter(path: str) -> PrefixCounter:
    """One counter per vocabulary file and worker process."""
    return PrefixCounter(path)


def _count(batches: Iterator[pa.RecordBatch], tokenizer_path: str, budget: int, keep_steps: bool) -> Iterator[pa.RecordBatch]:
    counter = prefix_counter(tokenizer_path)
    for batch in batches_of(batches):
        steps, at = counter.table.look_up(batch["text"])
        _, byte_at = text_bytes(batch["text"])
        totals = np.concatenate([[0], np.cumsum(steps, dtype=np.int64)])
        n_tokens = totals[at[1:]] - totals[at[:-1]]
        fits = np.diff(at)
        for k in np.flatnonzero(n_tokens > budget):
            fits[k] = characters_within(steps[at[k] : at[k + 1]], budget)
        columns = {
            "doc_id": batch["doc_id"], "n_bytes": pa.array(np.diff(byte_at)), "n_tokens": pa.array(n_tokens),
            "chars_within_budget": pa.array(fits),
        }
        if keep_steps:
            columns["steps"] = pa.array([steps[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())
        yield pa.RecordBatch.from_pydict(columns)


def count_prefix_tokens(docs: DataFrame, tokenizer_path: str, budget: int, keep_steps: bool = True) -> DataFrame:
    """Exact token counts of whole texts and of all their prefixes.

    ``docs`` needs doc_id and text; other columns are ignored and a null text is
    empty. Returns doc_id, n_bytes, n_tokens, chars_within_budget (the longest
    prefix of at most ``budget`` tokens, all shorter ones being within it too)
    and steps: for each character, by how much it changes the token count.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_column().alias("text"))
    schema = "doc_id long, n_bytes long, n_tokens long, chars_within_budget long" + ", steps binary" * keep_steps
    return texts.mapInArrow(partial(_count, tokenizer_path=tokenizer_path, budget=budget, keep_steps=keep_steps), schema)


def tokens_at(steps: bytes, characters: int) -> int:
    """The token count of a text's first ``characters`` characters."""
    return int(np.frombuffer(steps, np.int8)[:characters].sum(dtype=np.int64))


def characters_within(steps: bytes | np.ndarray, budget: int) -> int:
    """How many characters can be kept before the token count first exceeds ``budget``."""
    over = np.flatnonzero(np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64) > budget)
    return int(over[0]) if len(over) else len(np.frombuffer(steps, np.int8))
