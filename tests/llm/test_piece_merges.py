"""Piece merges against the sentencepiece library, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from areawatch.llm import piece_merges, queries
from areawatch.llm.tables import tokenizer_file

SCHEMA = "doc_id long, text string, ids int"


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))


def odd_texts() -> list[str | None]:
    """White space of all kinds, the space mark itself, special strings, rare characters, long words without spaces."""
    rng = random.Random(7)
    texts = [None, "", " ", "▁", "  ▁ x", "\n\n a", " " * 50 + "b", "<s> </s><unk> <0x41>", "😀😀 é́ 中国的", "a" * 300, "ab" * 500, "x\0y"]
    texts += ["".join(rng.choice("etaoinshrdlu ETA.,▁\né中😀19-") for _ in range(rng.randint(1, 60))) for _ in range(400)]
    texts += ["".join(rng.choice("etaoinshrdlubcg") for _ in range(rng.randint(100, 3000))) for _ in range(20)]
    return texts + texts[:9]


def test_ids_and_texts_equal_the_library(spark, library, tmp_path):
    texts = odd_texts()
    rows = [(k if k else None, t, k) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in queries.piece_ids(spark, str(tmp_path)).collect()}
    for key, text, _ in rows:
        ids = library.encode(text or "")
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), library.decode(ids))]
        assert [got[key].n_tokens, got[key].ids_sha256, got[key].decoded_sha256] == [len(ids), *digests]


def test_any_ids_decode_like_the_library(spark, library):
    rng = random.Random(8)
    kinds = [lambda: rng.choice([0, 1, 2]), lambda: rng.randrange(3, 259), lambda: rng.randrange(259, 32000), lambda: 28705]
    rows = [(k, None, [rng.choice(kinds)() for _ in range(rng.randint(0, 12))] if k else None) for k in range(500)]
    df = spark.createDataFrame(rows, "part int, text string, ids array<int>")
    for r in piece_merges.decode_ids(df, tokenizer_file("piece_bpe_32k.model")).collect():
        assert r.text == library.decode(rows[r.part][2] or [])


def test_no_texts_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    path = tokenizer_file("piece_bpe_32k.model")
    assert piece_merges.decode_ids(piece_merges.encode_texts(none, path), path).count() == 0


def test_words_merged_one_by_one_agree(library):
    """A vocabulary whose merges bring others forward takes one pair of a word at a time."""
    merger = piece_merges.PieceMerger(tokenizer_file("piece_bpe_32k.model"))
    merger.one_at_a_time[:] = True
    words = [" banana", " " + "ab" * 30, " Mississippi"]
    ids, ends = merger.merge(words)
    assert [p.tolist() for p in np.split(ids, ends[:-1])] == [library.encode(w[1:]) for w in words]
