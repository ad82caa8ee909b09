"""Document quality from a conditional random field over the text's lines.

Each line is good or bad. What a line looks like, what its neighbours look like
and which label the line before has decide together; the forward-backward
algorithm gives each line's probability of being good. A document's quality is
their mean, weighted by the lines' lengths.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areawatch.llm import labelled
from areawatch.llm.labelled import balance, in_parts, sigmoid
from areawatch.llm.tables import text_column, text_slices
from areawatch.llm.words import text_bytes

#: Steps of the training, and how often models are averaged meanwhile if workers share it.
STEPS = 200
ROUNDS = 5
#: Bounds between the levels that each measure of a line is sorted into.
LEVELS = {
    "upper case": (0.02, 0.1, 0.3, 0.6),
    "symbols": (0.005, 0.02, 0.05, 0.15),
    "digits": (0.005, 0.03, 0.1, 0.3),
    "repeats": (0.02, 0.1, 0.3, 0.7),
    "stops": (0.001, 0.01, 0.03, 0.08),
    "word length": (3.0, 4.5, 6.0, 8.0),
    "length": (15.0, 60.0, 200.0, 800.0),
}


def _class(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_UPPER = _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = _class("0123456789")
_STOP = _class(".,")
_SYMBOL = _class("!#$%&*+/<=>?@[\\]^_`{|}~")
_SPACE = _class(" \t\r\n\x0b\x0c")


def line_measures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The level of each measure of each line, the lines' lengths in bytes, and where each text's lines start.

    Every text has at least one line.
    """
    data, at = text_bytes(texts)
    begins = np.zeros(len(data) + 1, bool)
    begins[1:] = data == 10
    begins[at] = False
    # An empty text's line starts where the next text does, so starts are merged, not marked.
    starts = np.sort(np.concatenate([np.flatnonzero(begins), at[:-1]]), kind="stable")
    firsts = np.searchsorted(np.flatnonzero(begins), at[:-1]) + np.arange(len(at) - 1)
    ends = np.append(starts[1:], len(data))
    lengths = ends - starts

    def count(marks: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return total[ends] - total[starts]

    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1])
    word, stop = edge[::2], edge[1::2]
    size = stop - word
    like = np.zeros(len(word), bool)
    if len(word) > 1:
        like[1:] = size[1:] == size[:-1]
        for place in (word, word + size // 2, stop - 1):
            like[1:] &= data[place[1:]] == data[place[:-1]]
    begun, repeated = np.zeros(len(data), bool), np.zeros(len(data), bool)
    begun[word], repeated[word[like]] = True, True
    words, n = np.maximum(count(begun), 1), np.maximum(lengths, 1)
    measures = [
        count(_UPPER[data]) / n, count(_SYMBOL[data]) / n, count(_DIGIT[data]) / n, count(repeated) / words,
        count(_STOP[data]) / n, lengths / words, lengths,
    ]
    levels = np.stack([np.searchsorted(bounds, m, side="right") for bounds, m in zip(LEVELS.values(), measures)], axis=1)
    return levels, lengths, np.append(firsts, len(starts))


def line_features(levels: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each line, the rows of the weight table that apply: its own levels and those of the lines beside it."""
    wide = max(map(len, LEVELS.values())) + 1
    own = levels + wide * np.arange(levels.shape[1])
    size = wide * levels.shape[1]
    before, after = np.full_like(own, 3 * size), np.full_like(own, 3 * size)
    before[1:], after[:-1] = own[:-1] + size, own[1:] + 2 * size
    before[at[:-1]], after[at[1:] - 1] = 3 * size, 3 * size
    return np.concatenate([own, before, after], axis=1)


@dataclass
class LineField:
    """Weights of the field; ``moves[i, j]`` is for label j after label i, 1 being good."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def numbers(self) -> np.ndarray:
        """The weights and moves, one a row."""
        return np.concatenate([self.weights, self.moves.ravel()])[:, None]

    def with_numbers(self, numbers: np.ndarray) -> LineField:
        """This field with other :meth:`numbers`."""
        return replace(self, weights=numbers[:-4, 0], moves=numbers[-4:, 0].reshape(2, 2))

    def logits(self, levels: np.ndarray, lengths: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Each text's logit from its :func:`line_measures`."""
        evidence = self.weights[line_features(levels, at)].sum(axis=1)
        forward, backward = messages(evidence, self.moves, at)
        chances = sigmoid(forward + backward)
        weight = np.maximum(lengths, 1)
        mean = np.add.reduceat(chances * weight, at[:-1]) / np.add.reduceat(weight, at[:-1])
        mean = np.clip(mean, 1e-6, 1 - 1e-6)
        return np.log(mean / (1 - mean))

    def score(self, texts: pa.Array) -> np.ndarray:
        """0 to 1 for each text, higher for better ones."""
        return sigmoid(self.slope * self.logits(*line_measures(texts)) + self.offset)


def messages(evidence: np.ndarray, moves: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward (with the line's own evidence) and backward log-odds of good for each line.

    All texts advance together, line by line, those with most lines first.
    """

    def step(odds: np.ndarray, m: np.ndarray) -> np.ndarray:
        return np.logaddexp(m[0, 1], odds + m[1, 1]) - np.logaddexp(m[0, 0], odds + m[1, 0])

    sizes = np.diff(at)
    order = np.argsort(-sizes, kind="stable")
    first, last, longest = at[:-1][order], at[1:][order] - 1, int(sizes.max(initial=0))
    forward, backward = evidence.astype(np.float64).copy(), np.zeros(len(evidence))
    active = np.searchsorted(-sizes[order], -np.arange(longest), side="left")
    for k in range(1, longest):
        here = first[: active[k]] + k
        forward[here] += step(forward[here - 1], moves)
        here = last[: active[k]] - k
        backward[here] = step(backward[here + 1] + evidence[here + 1], moves.T)
    return forward, backward


def first_field() -> LineField:
    """The field before any step."""
    return LineField(np.zeros(3 * len(LEVELS) * (max(map(len, LEVELS.values())) + 1) + 1), np.zeros((2, 2)))


def improved(field: LineField, labels: np.ndarray, levels: np.ndarray, lengths: np.ndarray, at: np.ndarray, steps: int) -> LineField:
    """A new field after some steps along the gradient of the labels' likelihood.

    Lines start with their document's label; both labels weigh the same.
    """
    field = replace(field, weights=field.weights.copy(), moves=field.moves.copy())
    rows = line_features(levels, at)
    doc = np.repeat(np.arange(len(labels)), np.diff(at))
    target, share = labels[doc].astype(np.float64), np.maximum(lengths, 1) / np.add.reduceat(np.maximum(lengths, 1), at[:-1])[doc]
    share *= balance(labels)[doc]
    inner = np.setdiff1d(np.arange(len(doc)), at[:-1])
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[doc[inner - 1]], labels[doc[inner]]), share[inner])
    speed_w, speed_m = np.zeros(len(field.weights)), np.zeros((2, 2))
    for _ in range(steps):
        evidence = field.weights[rows].sum(axis=1)
        forward, backward = messages(evidence, field.moves, at)
        error = (target - sigmoid(forward + backward)) * share / len(labels)
        slope_w = np.bincount(rows.ravel(), np.repeat(error, rows.shape[1]), len(field.weights)) - 1e-5 * field.weights
        joint = np.stack([
            field.moves[i, j] + i * forward[inner - 1] + j * (evidence[inner] + backward[inner]) for i in (0, 1) for j in (0, 1)
        ])
        joint = np.exp(joint - joint.max(axis=0))
        expected = (joint / joint.sum(axis=0) * share[inner]).sum(axis=1).reshape(2, 2)
        slope_m = (seen - expected) / len(labels) - 1e-3 * field.moves
        speed_w, speed_m = 0.9 * speed_w + slope_w, 0.9 * speed_m + slope_m
        field.weights += 0.3 * speed_w
        field.moves += 0.1 * speed_m
        field.weights[-1] = 0
    return field


def calibrated(field: LineField, judged: pd.DataFrame) -> LineField:
    """The field with the slope and offset that fit ``judged`` (logit, label, weight) best."""
    logits, labels, weights = (judged[c].to_numpy(np.float64) for c in ("logit", "label", "weight"))
    slope, offset = 1.0, 0.0
    for _ in range(50):  # Newton steps of a logistic fit
        p = sigmoid(slope * logits + offset)
        inputs = np.stack([logits, np.ones_like(logits)])
        curve = (inputs * (weights * p * (1 - p))) @ inputs.T + 1e-3 * np.eye(2)
        change = np.linalg.solve(curve, inputs @ (weights * (labels - p)) - 1e-3 * np.array([slope - 1, offset]))
        slope, offset = slope + np.clip(change[0], -1, 1), offset + np.clip(change[1], -1, 1)
    return replace(field, slope=float(slope), offset=float(offset))


def train(sample: pd.DataFrame) -> LineField | None:
    """Fit the field to texts in memory (text, label, weight), then calibrate it; None unless both labels occur."""
    if sample["label"].nunique() < 2:
        return None
    measures = in_parts(sample["text"], line_measures)
    field = improved(first_field(), sample["label"].to_numpy(), *measures, STEPS)
    return calibrated(field, sample.assign(logit=field.logits(*measures)))


def train_on(docs: DataFrame, labels: DataFrame, learn: Column) -> LineField | None:
    """:func:`train` on all labelled documents for which ``learn`` holds, spread over all workers."""
    bundles = labelled.bundles_of(labelled.labelled_texts(docs, labels, "quality", learn), line_measures)
    if bundles is None:
        return None
    field = first_field()
    for _ in range(ROUNDS):
        field = labelled.next_model(bundles, field, lambda field, labels, tuning, levels, lengths, at: improved(
            field, labels, levels.reshape(-1, len(LEVELS)), lengths, at, STEPS // ROUNDS))
    return calibrated(field, labelled.counted_logits(bundles, field, lambda field, levels, lengths, at: (
        field.logits(levels.reshape(-1, len(LEVELS)), lengths, at), np.zeros(len(at) - 1))))


def with_quality(docs: DataFrame, field: LineField | None, column: str = "quality_score") -> DataFrame:
    """``docs`` with a score from 0 to 1 for each whole text; higher is better.

    Only ``text`` is read, null as empty. Without a field, that is when the labels
    had one class or none, every score is 1.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if field is None or not len(texts):
            return pa.array(np.ones(len(texts)))
        return pa.array(np.concatenate([field.score(t) for t in text_slices(texts)]))

    return docs.withColumn(column, score(text_column()))
