"""The language of web pages by fusing evidence from text, markup and address.

The text gives a likelihood for each language. How much a declared language or an
address suffix says is learnt from the pages: grouped sums of the text's verdicts
show which languages go with each value. A host's pages share a prior, drawn
towards its domain's, which is drawn towards that of all pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areawatch.llm.tables import batches_of, store, text_column
from areawatch.llm.words import text_bytes

#: Characters that the training texts hold before no further text is added.
SAMPLE_CHARACTERS = 60_000_000
#: Documents of known language that the text model is trained on at most.
TRAINING_DOCUMENTS = 4_000
SLOTS = 1 << 15
#: Letter groups of a page that count at most as if they were independent evidence.
FULL_EVIDENCE = 40.0
#: Pages that a broader prior is worth when a narrower one is formed.
PRIOR_PAGES = 5.0

HIDDEN = re.compile(r"<!--|<(script|style|nav|head)\b", re.IGNORECASE)
HIDDEN_ENDS = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in ("script", "style", "nav", "head")} | {"": re.compile("-->")}
TAG = re.compile(r"<[^>]*>")
PAGE_TAG = re.compile(r"<html\b[^>]*", re.IGNORECASE)
DECLARED = re.compile(r"\blang\s*=\s*[\"']?([A-Za-z]+)", re.IGNORECASE)


def without_hidden(page: str) -> str:
    """The page without comments, scripts, styles and menus, in one pass from left to right.

    A part that never ends is not hidden; its kind is not looked for again.
    """
    shown, at, search, endless = [], 0, 0, set()
    while begin := HIDDEN.search(page, search):
        kind = (begin[1] or "").lower()
        end = None if kind in endless else HIDDEN_ENDS[kind].search(page, begin.end())
        if end is None:
            endless.add(kind)
            search = begin.end()
            continue
        shown.append(page[at : begin.start()])
        at = search = end.end()
    return " ".join([*shown, page[at:]])


def read_page(page: str) -> tuple[str, str]:
    """The language a page declares, or "", and its text without markup, scripts and menus.

    A declaration counts wherever it stands, but not inside a comment or script.
    """
    shown = without_hidden(page)
    declared = next(filter(None, (DECLARED.search(tag[0]) for tag in PAGE_TAG.finditer(shown))), None)
    last = shown.rfind(">") + 1  # no tag ends after it
    return declared[1].lower() if declared else "", html.unescape(TAG.sub(" ", shown[:last]) + shown[last:])


def letter_groups(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed groups of four bytes in every text, and where each text's start."""
    data, at = text_bytes(texts)
    if len(data) < 4:
        return np.zeros(0, np.int64), np.zeros(len(at), np.int64)
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    four = low[:-3] | low[1:-2] << np.uint32(8) | low[2:-1] << np.uint32(16) | low[3:] << np.uint32(24)
    groups = (four * np.uint32(0x9E3779B1)) >> np.uint32(17)
    return groups.astype(np.int64), np.minimum(at, len(groups))


class TextLanguage:
    """Naive Bayes over letter groups: how likely each language's texts have them."""

    def __init__(self, texts: list[str], languages: list[str]):
        self.names = sorted(set(languages))
        counts = np.full((len(self.names), SLOTS), 0.5)
        groups, at = letter_groups(pa.array(texts, pa.string()))
        for k, name in enumerate(languages):
            counts[self.names.index(name)] += np.bincount(groups[at[k] : at[k + 1]], minlength=SLOTS)
        self.logs = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32) if self.names else counts

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Log-probability of each language given each text alone, all languages being equally likely before."""
        groups, at = letter_groups(texts)
        sizes = np.diff(at)
        sums = np.stack([np.diff(np.concatenate([[0], np.cumsum(row[groups], dtype=np.float64)])[at]) for row in self.logs], axis=1)
        scaled = sums * (np.minimum(sizes, FULL_EVIDENCE) / np.maximum(sizes, 1))[:, None]
        return scaled - np.logaddexp.reduce(scaled, axis=1, keepdims=True)


def train_text_model(docs: DataFrame, size: int = TRAINING_DOCUMENTS, characters: int = SAMPLE_CHARACTERS) -> TextLanguage:
    """Learn letter groups from at most ``size`` texts (text, lang) of 40 characters and more, equally many per language.

    Each language's texts with the smallest hashes are chosen, however many there are.
    Copies of a text count once, rows with a null are not used. If the texts together exceed
    ``characters``, those with the greatest hashes are left out again.
    """
    known = docs.select(text_column().alias("text"), "lang").where("lang is not null and length(text) >= 40").withColumn("place", F.xxhash64("text"))
    places = known.groupBy("lang", "place").agg(F.count("*").alias("copies"))
    languages = max(1, places.select("lang").distinct().count())
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    chosen = places.withColumn("rank", rank).where(F.col("rank") <= max(1, size // languages)).select("lang", "place")
    # ``size`` bounds the chosen hashes.
    texts = store(known.join(F.broadcast(chosen), ["lang", "place"]).distinct(), "language-sample")
    before = F.sum(F.length("text")).over(Window.orderBy("place", "lang", "text").rowsBetween(Window.unboundedPreceding, -1))
    rows = sorted(texts.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < characters).select("text", "lang").collect())
    return TextLanguage([r.text for r in rows], [r.lang for r in rows])


def page_languages(pages: DataFrame, model: TextLanguage) -> DataFrame:
    """The language of each page of ``pages`` (page_id, url, html).

    Returns page_id, host, declared, suffix, text_language, language and confidence
    (its probability). A null or empty page is judged by its address, a null
    address counts as the host "". Without a trained language, both are null.
    """
    names = model.names

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(batches):
            read = [read_page(s) for s in batch["html"].to_pylist()]
            logs = model.chances(pa.array([text for _, text in read], pa.string()))
            columns = [batch["page_id"], batch["url"], pa.array([declared for declared, _ in read]), pa.array(list(logs), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "declared", "logs"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), text_column("url").alias("url"), text_column("html").alias("html"))
    if not names:
        return rows.selectExpr(
            "page_id", "'' host", "'' declared", "'' suffix", "cast(null as string) text_language", "cast(null as string) language",
            "cast(null as double) confidence",
        )
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z]+://(?:[^/@]*@)?([^/:?#]+)", 1))
    judged = store(
        rows.mapInArrow(judge, "page_id long, url string, declared string, logs array<double>")
        .withColumn("host", host)
        .withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
        .withColumn("suffix", F.regexp_extract("host", r"([^.]+)$", 1))
        .drop("url"),
        "page-evidence",
    )

    def sums(*keys: str) -> DataFrame:
        return judged.groupBy(*keys).agg(F.array(*(F.sum(F.exp(F.col("logs")[k])) for k in range(len(names)))).alias("n"))

    total = np.array((sums().first() or [None])[0] or [0.0] * len(names), float) + 1.0
    everywhere = F.lit((total / total.sum()).tolist())

    def smoothed(counts: str, prior: Column) -> Column:
        pages_seen = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(counts, prior, lambda n, p: (n + PRIOR_PAGES * p) / (pages_seen + PRIOR_PAGES))

    domains = sums("domain").select("domain", smoothed("n", everywhere).alias("domain_prior"))
    hosts = sums("domain", "host").join(domains, "domain").select("domain", "host", smoothed("n", F.col("domain_prior")).alias("prior"))

    def evidence(key: str) -> DataFrame:
        """How much likelier each language's pages have the value than pages at large."""
        return sums(key).select(key, F.zip_with(smoothed("n", everywhere), everywhere, lambda p, q: F.log(p / q)).alias(f"{key}_logs"))

    joined = judged.join(hosts, ["domain", "host"]).join(evidence("declared"), "declared").join(evidence("suffix"), "suffix")
    scores = [F.col("logs")[k] + F.log(F.col("prior")[k]) + F.col("declared_logs")[k] + F.col("suffix_logs")[k] for k in range(len(names))]
    best = F.array_max(F.array(*(F.struct(s.alias("score"), F.lit(n).alias("name")) for s, n in zip(scores, names))))
    by_text = F.array_max(F.array(*(F.struct(F.col("logs")[k].alias("score"), F.lit(n).alias("name")) for k, n in enumerate(names))))
    return (
        joined.withColumn("scores", F.array(*scores))
        .withColumn("best", best)
        .select(
            "page_id", "host", "declared", "suffix", by_text["name"].alias("text_language"), F.col("best.name").alias("language"),
            (1 / F.aggregate("scores", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best.score")))).alias("confidence"),
        )
    )
