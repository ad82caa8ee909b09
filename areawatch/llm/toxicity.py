"""A convolutional text classifier for toxic documents, trained on all labelled ones.

Words are hashed to embeddings. Filters of several widths slide over them, each
filter's greatest response in the text counts, and a linear layer weighs these.
The threshold is calibrated for each language, which common words tell.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areawatch.llm import labelled
from areawatch.llm.labelled import balance, best_threshold, in_parts, sigmoid
from areawatch.llm.tables import text_column, text_slices
from areawatch.llm.words import byte_strings, split_words

BUCKETS = 1 << 20
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = DIMENSIONS
EPOCHS = 8
#: Words that fewer training documents hold have no embedding of their own.
LEAST_DOCUMENTS = 3
#: Words that are convolved at a time.
STRETCH = 400_000

#: Very common words of a language; the language with most of them in a text is taken for its own.
COMMON_WORDS = {
    "en": "the of and to in is that for it with was on be by this are from",
    "fr": "le la les des et un une du que qui dans pour est sur pas au avec par",
    "de": "der die das und den von zu mit sich des auf ist im dem nicht ein eine als auch",
    "es": "el los las y del se una por con para su al lo como esta",
}


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word's bucket, each text's language number, and where each text's words start."""
    words, at = split_words(texts)
    coded = words.dictionary_encode()
    distinct = byte_strings(coded.dictionary)
    codes = coded.indices.to_numpy()
    buckets = (np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct)) % BUCKETS).astype(np.int32)
    common = {w.encode(): k for k, ws in enumerate(COMMON_WORDS.values(), 1) for w in ws.split()}
    language_of = np.fromiter((common.get(w, 0) for w in distinct), np.int8, len(distinct))[codes]
    common_at = np.flatnonzero(language_of)
    text = np.searchsorted(at, common_at, side="right") - 1
    kinds = len(COMMON_WORDS) + 1
    counts = np.bincount(text * kinds + language_of[common_at], minlength=kinds * (len(at) - 1)).reshape(-1, kinds)
    return buckets[codes], counts[:, 1:].argmax(axis=1), at


@dataclass
class TextConvolution:
    """The trained network; bucket ``BUCKETS`` is the empty place after a text."""

    slots: np.ndarray
    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    biases: dict[int, np.ndarray]
    head: np.ndarray
    offset: float
    thresholds: np.ndarray

    def numbers(self) -> np.ndarray:
        """All that is learnt by steps, as rows of equal width: embeddings, filters, biases, head and offset."""
        last = np.full((1, FILTERS), self.offset, np.float32)
        parts = [self.embeddings, *self.filters.values(), *self.biases.values(), self.head, last]
        return np.concatenate([p.reshape(-1, FILTERS) for p in parts])

    def with_numbers(self, numbers: np.ndarray) -> TextConvolution:
        """This network with other :meth:`numbers`."""
        sizes = [len(self.embeddings), *(w * DIMENSIONS for w in WIDTHS), *(1 for _ in WIDTHS), len(WIDTHS)]
        embeddings, *rest, head, last = np.split(numbers, np.cumsum(sizes))
        filters = {w: f.reshape(w, DIMENSIONS, FILTERS) for w, f in zip(WIDTHS, rest)}
        biases = {w: b[0] for w, b in zip(WIDTHS, rest[len(WIDTHS) :])}
        return replace(self, embeddings=embeddings, filters=filters, biases=biases, head=head.ravel(), offset=float(last[0, 0]))

    def responses(self, ids: np.ndarray, width: int) -> np.ndarray:
        """Each filter's response at each place; ``ids`` are embedding rows."""
        vectors, n = self.embeddings[ids], len(ids) - width + 1
        return sum(vectors[j : j + n] @ self.filters[width][j] for j in range(width)) + self.biases[width]

    def pooled(self, buckets: np.ndarray, at: np.ndarray, stretch: int = STRETCH) -> np.ndarray:
        """Each filter's greatest response in each text, at least 0. Long texts are taken stretch by stretch.

        A text's places are those of its words and one more, so a filter sees its own words only.
        """
        ids, starts = spaced(self.slots[buckets], at)
        ends = starts + np.diff(at) + 1
        found = np.zeros((len(at) - 1, len(WIDTHS) * FILTERS), np.float32)
        for a in range(0, len(ids), stretch):
            b = min(a + stretch, len(ids))
            first, last = np.searchsorted(ends, a, side="right"), np.searchsorted(starts, b)
            if first == last:
                continue
            edges = np.stack([np.maximum(starts[first:last], a), np.minimum(ends[first:last], b)], axis=1).ravel() - a
            for k, width in enumerate(WIDTHS):
                out = self.responses(ids[a : b + width - 1], width)
                # The last text's stretch may end with the responses themselves.
                most = np.maximum.reduceat(out, edges[edges < len(out)], axis=0)[::2]
                own = found[first:last, k * FILTERS : (k + 1) * FILTERS]
                np.maximum(own, most, out=own)
        return found

    def logits(self, buckets: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.pooled(buckets, at) @ self.head + self.offset

    def score(self, texts: pa.Array) -> np.ndarray:
        """0 to 1 for each text; 0.5 is the calibrated threshold of its language."""
        buckets, language, at = hashed_words(texts)
        return sigmoid(self.logits(buckets, at) - self.thresholds[language])


def spaced(ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' ids with empty places (row 0) after each, so that no filter spans two texts."""
    gap = max(WIDTHS)
    starts = at[:-1] + gap * np.arange(len(at) - 1)
    out = np.zeros(len(ids) + gap * (len(at) - 1), np.int64)
    out[np.arange(len(ids)) + gap * np.repeat(np.arange(len(at) - 1), np.diff(at))] = ids
    return out, starts


def documents_with(buckets: np.ndarray, at: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """How many texts of either label hold a word of each bucket."""
    text = np.repeat(np.arange(len(labels)), np.diff(at))
    once = np.unique(text * BUCKETS + buckets)
    return np.bincount(labels[once // BUCKETS] * BUCKETS + once % BUCKETS, minlength=2 * BUCKETS).reshape(2, BUCKETS)


def first_network(kept: np.ndarray, held: np.ndarray, documents: np.ndarray, seed: int = 7) -> TextConvolution:
    """The network before any step, for the buckets ``kept``.

    ``held`` says how many of the ``documents`` of either label hold each of them. Embeddings
    begin with how much more often toxic texts hold the word.
    """
    rng = np.random.default_rng(seed)
    slots = np.zeros(BUCKETS, np.int32)
    slots[kept] = np.arange(1, len(kept) + 1)
    share = [(h + 2.0) / (n + 4.0) for h, n in zip(held, documents)]
    embeddings = np.empty((len(kept) + 1, DIMENSIONS), np.float32)
    for k in range(0, len(embeddings), 10_000):
        embeddings[k : k + 10_000] = rng.normal(0, 0.1, embeddings[k : k + 10_000].shape)
    embeddings[1:, 0] = np.log(share[1] / share[0])
    embeddings[0] = 0
    filters = {w: rng.normal(0, 0.2, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS}
    for w in WIDTHS:
        filters[w][:, 0] = np.abs(filters[w][:, 0]) + 0.3
    biases = {w: np.zeros(FILTERS, np.float32) for w in WIDTHS}
    return TextConvolution(slots, embeddings, filters, biases, np.full(len(WIDTHS) * FILTERS, 0.1, np.float32), -2.0, np.zeros(len(COMMON_WORDS)))


def improved(net: TextConvolution, labels: np.ndarray, tuning: np.ndarray, buckets: np.ndarray, at: np.ndarray, epoch: int) -> TextConvolution:
    """A new network after one pass over the texts that are not for tuning."""
    net = net.with_numbers(net.numbers())
    ids, weights, learnt = net.slots[buckets], np.zeros(len(labels)), np.flatnonzero(tuning == 0)
    weights[learnt] = balance(labels[learnt])
    for group in np.array_split(np.random.default_rng(epoch).permutation(learnt), max(1, len(learnt) // 32)):
        if len(group):
            _step(net, [ids[at[k] : at[k + 1]] for k in group], labels[group], weights[group], 0.1 / (1 + epoch))
    return net


def all_logits(net: TextConvolution, buckets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Each text's logit, some texts at a time."""
    parts = [at[k : k + 401] for k in range(0, len(at) - 1, 400)]
    return np.concatenate([net.logits(buckets[p[0] : p[-1]], p - p[0]) for p in parts])


def with_thresholds(net: TextConvolution, judged: pd.DataFrame) -> TextConvolution:
    """The network with each language's best threshold for ``judged`` (logit, label, group, tuning, weight).

    Only rows for tuning count if there are any. A language with few documents of a label gets the threshold of all.
    """
    if judged["tuning"].any():
        judged = judged[judged["tuning"] != 0]

    def best(rows: pd.DataFrame) -> float:
        return best_threshold(*(rows[c].to_numpy() for c in ("logit", "label", "weight")))

    thresholds = np.full(len(COMMON_WORDS), best(judged))
    for k, own in judged.groupby("group"):
        if own.groupby("label")["weight"].sum().reindex([0, 1], fill_value=0).min() >= 10:
            thresholds[k] = best(own)
    return replace(net, thresholds=thresholds)


def train(sample: pd.DataFrame, seed: int = 7) -> TextConvolution | None:
    """Fit the network to texts in memory (text, label, weight); None unless both labels occur.

    Four fifths are learnt from, the rest calibrates the thresholds.
    """
    if sample["label"].nunique() < 2:
        return None
    buckets, language, at = in_parts(sample["text"], hashed_words)
    labels = sample["label"].to_numpy()
    tuning = np.random.default_rng(seed).permutation(len(labels)) % labelled.TUNING == 0
    if len(set(labels[tuning])) < 2 or len(set(labels[~tuning])) < 2:
        tuning = np.zeros(len(labels), bool)
    held = documents_with(buckets[np.repeat(~tuning, np.diff(at))], np.append(0, np.cumsum(np.diff(at)[~tuning])), labels[~tuning])
    kept = np.flatnonzero(held.sum(axis=0) >= LEAST_DOCUMENTS)
    net = first_network(kept, held[:, kept], np.bincount(labels[~tuning], minlength=2), seed)
    for epoch in range(EPOCHS):
        net = improved(net, labels, tuning, buckets, at, epoch)
    logits = all_logits(net, buckets, at)
    return with_thresholds(net, pd.DataFrame({"logit": logits, "label": labels, "group": language, "tuning": tuning, "weight": sample["weight"]}))


def _step(net: TextConvolution, docs: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, rate: float) -> None:
    """One gradient step on a few documents; only the places of greatest response take part."""
    at = np.concatenate([[0], np.cumsum([len(d) for d in docs])])
    ids, starts = spaced(np.concatenate(docs), at)
    ends = np.append(starts[1:], len(ids)) - max(WIDTHS) + 1
    places, values = {}, []
    for w in WIDTHS:
        out = net.responses(ids, w)
        places[w] = np.stack([a + out[a:b].argmax(axis=0) for a, b in zip(starts, ends)])
        values.append(np.take_along_axis(out, places[w], axis=0))
    pooled = np.maximum(np.concatenate(values, axis=1), 0)
    error = (sigmoid(pooled @ net.head + net.offset) - labels).astype(np.float32) * weights.astype(np.float32) / len(docs)
    back = error[:, None] * net.head * (pooled > 0)
    net.head -= rate * (error @ pooled + 1e-4 * net.head)
    net.offset -= rate * float(error.sum())
    for k, w in enumerate(WIDTHS):
        own = back[:, k * FILTERS : (k + 1) * FILTERS]
        net.biases[w] -= rate * own.sum(axis=0)
        for j in range(w):
            rows = ids[places[w] + j]
            change = own[:, :, None] * net.filters[w][j].T[None]
            net.filters[w][j] -= rate * np.einsum("nf,nfd->df", own, net.embeddings[rows])
            np.subtract.at(net.embeddings, rows.ravel(), rate * change.reshape(-1, DIMENSIONS))
    net.embeddings[0] = 0


def train_on(docs: DataFrame, labels: DataFrame, learn: Column) -> TextConvolution | None:
    """Train on all labelled documents for which ``learn`` holds; None unless both labels occur.

    Word counts, steps and thresholds are those of :func:`train`, with the documents spread over all workers.
    """
    bundles = labelled.bundles_of(labelled.labelled_texts(docs, labels, "toxic", learn), hashed_words)
    if bundles is None:
        return None

    def words(labels: np.ndarray, tuning: np.ndarray, buckets: np.ndarray, language: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
        own = tuning == 0
        starts = np.append(0, np.cumsum(np.diff(at)[own]))
        held = documents_with(buckets[np.repeat(own, np.diff(at))], starts, labels[own])
        found = np.flatnonzero(held.any(axis=0))
        # The last row counts the documents themselves.
        counts = np.concatenate([held[:, found], np.bincount(labels[own], minlength=2)[:, None]], axis=1)
        return {"bucket": np.append(found, BUCKETS), "clean": counts[0], "toxic": counts[1]}

    held = labelled.from_bundles(bundles, words, "bucket long, clean long, toxic long").groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counts = np.zeros((2, BUCKETS + 1), np.int64)
    for part in labelled.fetched(held.where((F.col("clean") + F.col("toxic") >= LEAST_DOCUMENTS) | (F.col("bucket") == BUCKETS))):
        counts[:, part["bucket"].to_numpy()] = part["clean"].to_numpy(), part["toxic"].to_numpy()
    kept = np.flatnonzero(counts[:, :-1].any(axis=0))
    net = first_network(kept, counts[:, kept], counts[:, -1])
    for epoch in range(EPOCHS):
        net = labelled.next_model(bundles, net, lambda net, labels, tuning, buckets, language, at, epoch=epoch: improved(
            net, labels, tuning, buckets, at, epoch))
    return with_thresholds(net, labelled.counted_logits(bundles, net, lambda net, buckets, language, at: (all_logits(net, buckets, at), language)))


def with_toxicity(docs: DataFrame, net: TextConvolution | None, column: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 for each whole text; 0.5 and more is toxic.

    Only ``text`` is read, null as empty. Without a network, that is when the
    labels had one class or none, every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if shared.value is None or not len(texts):
            return pa.array(np.zeros(len(texts)))
        return pa.array(np.concatenate([shared.value.score(t) for t in text_slices(texts)]).astype(np.float64))

    return docs.withColumn(column, score(text_column()))
