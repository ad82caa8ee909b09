"""Token alignment against a plain version that walks through both libraries' tokens."""

from __future__ import annotations

import collections
import hashlib
import random

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from areawatch.llm import queries, token_alignment
from areawatch.llm.tables import tokenizer_file
from areawatch.llm.token_counts import byte_characters

SCHEMA = "doc_id long, text string, block int, links string"


def ends(parts: list[bytes]) -> list[int]:
    found, total = [], 0
    for part in parts:
        total += len(part)
        found.append(total)
    return found


def plain_groups(texts: list[str | None]) -> list[list[tuple[list[int], list[int]]]]:
    first = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    to_byte, found = byte_characters(), []
    for text in texts:
        one = first.encode(f" {text}" if text else "", add_special_tokens=False)
        ids = [one.ids, second.encode(text or "")]
        names = [second.id_to_piece(i) for i in ids[1]]
        read = [
            [bytes(to_byte[c] for c in t) for t in one.tokens],
            [bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(ids[1], names)],
        ]
        if not text or {b"".join(r) for r in read} != {f" {text}".encode()}:
            found.append([])
            continue
        at, groups, start = [ends(r) for r in read], [], [0, 0]
        for end in sorted(set(at[0]) & set(at[1])):
            stop = [side.index(end) + 1 for side in at]
            groups.append(tuple(i[a:b] for i, a, b in zip(ids, start, stop)))
            start = stop
        found.append(groups)
    return found


def test_groups_and_scores_equal_a_plain_version(spark, tmp_path):
    rng = random.Random(4)
    texts = [None, "", " ", "a ▁ b", "one two two two two two", "one two", "<|endoftext|> <s>", "😀 中国的\n\n x", "word " * 9000, "a" * 500]
    texts += ["".join(rng.choice("etaoin shrdlu.,ÉA1") for _ in range(rng.randint(1, 80))) for _ in range(200)]
    texts += texts[4:6]
    rows = [(k or None, t, k, "x") for k, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in queries.aligned_tokens(spark, str(tmp_path)).collect()}
    groups = plain_groups(texts)
    links = [[(a[-1], b[-1]) for a, b in g] for g in groups]
    counts = collections.Counter(pair for some in links for pair in some)
    n_docs = collections.Counter(pair for some in links for pair in set(some))
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for (key, *_), own, pairs in zip(rows, groups, links):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        r = got[key]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(own))
        assert r.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if own else "")
        assert r.n_best == sum(counts[p] == best[p[1]] for p in pairs)
        assert (r.count_sum, r.n_lone) == (sum(counts[p] for p in pairs), sum(n_docs[p] == 1 for p in pairs))


def test_no_texts_have_no_links(spark):
    none = spark.createDataFrame([], SCHEMA)
    aligned = token_alignment.align_tokens(none, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    assert token_alignment.link_scores(aligned).count() == 0
