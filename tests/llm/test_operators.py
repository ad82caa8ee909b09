"""Each corpus operator against a plain version of its rule, on small rows made up for the tests."""

from __future__ import annotations

import collections
import glob
import random
import re
import time
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from areawatch.llm import (
    decontamination, document_hashes, grammar_ids, labelled, line_quality, near_duplicates, packing, page_language, private_data,
    queries, token_counts, toxicity,
)
from areawatch.llm.tables import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, shard int, part int"


def invented(n: int, seed: int = 3) -> list[str]:
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeiorst") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    return [" ".join(rng.choice(words) for _ in range(rng.randint(1, 120))).capitalize() + ".\n" for _ in range(n)]


def rows() -> list[tuple]:
    """Texts with copies, near copies, odd white space, a special string, nulls, one long text and clashing columns."""
    texts = invented(60)
    texts += [texts[0], texts[0], texts[1] + " one more", "", "  \n\t ", "<|endoftext|> don't  it's\r\n\n x", "É́ 　 ß ΑΣ", None, "word " * 30_000]
    return [(3 * k + 1, t, None if k % 5 else "en", k, k) for k, t in enumerate(texts)] + [(None, "no id", "en", None, 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def encoded(name: str, end: int) -> dict:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, end] for r in rows()}


def test_id_shards_round_trip(docs, none):
    want, start = encoded("byte_bpe_50k.json", 0), 0
    blocks = grammar_ids.write_id_shards(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, block_ids=5_000)
    got = {r.doc_id: r for r in grammar_ids.read_id_shards(blocks).collect()}
    for key in sorted(want, key=lambda k: -1 if k is None else k):
        assert np.frombuffer(got[key].ids, "<u4").tolist() == want[key]
        assert (got[key].start, got[key].n_tokens) == (start, len(want[key]))
        start += len(want[key])
    row = blocks.orderBy("part", "start_in_part").first().asDict()
    grammar, keys, tokens, symbols = grammar_ids.read_block(row)
    last = len(keys) - 1
    ids = want[None if np.ma.is_masked(keys[last]) else int(keys[last])]
    assert grammar_ids.decode_document(row, last).tolist() == ids
    assert grammar.id_at(grammar.symbols[int(symbols[:last].sum()) :], len(ids) - 1) == ids[-1]
    assert grammar_ids.read_id_shards(grammar_ids.write_id_shards(none, tokenizer_file("byte_bpe_50k.json"), 0)).count() == 0


def test_grammar_replaces_frequent_pairs():
    ids = np.array([5, 6, 7] * 200 + [9], np.uint32)
    grammar, bounds = grammar_ids.compress(ids, np.array([0, 300, 601]), least=10)
    assert len(grammar.symbols) < 350 and grammar.expand(grammar.symbols).tolist() == ids.tolist()
    assert grammar.expand(grammar.symbols[: bounds[1]]).tolist() == ids[:300].tolist()


def test_runs_of_equal_ids_shrink():
    ids = np.array([4] * 100_000 + [5, 6] * 9 + [7] * 3, np.uint32)
    grammar, bounds = grammar_ids.compress(ids, np.array([0, 100_001, len(ids)]))
    assert len(grammar.symbols) < 60 and grammar.expand(grammar.symbols).tolist() == ids.tolist()
    assert grammar.expand(grammar.symbols[bounds[1] :]).tolist() == ids[100_001:].tolist()
    for width in (1, 3, 17):
        symbols = np.arange(70_000) % (1 << width)
        assert (grammar_ids.unpacked(grammar_ids.packed(symbols, width), len(symbols), width) == symbols).all()


def test_packing_places_every_id_once(docs, none):
    want, sequences = encoded("word_bpe_49k.json", 1), collections.defaultdict(list)
    found = collections.defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=256, grain=16).collect():
        found[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert len(r.ids) == 4 * r.length and r.doc_tokens == len(want[r.doc_id])
    for key, ids in want.items():
        pieces = sorted(found[key], key=lambda r: r.start)
        assert [i for r in pieces for i in np.frombuffer(r.ids, "<u4").tolist()] == ids
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert sum(r.length for r in pieces) <= 256
    assert len(sequences) <= 1.03 * sum(map(len, want.values())) / 256 + 2
    assert packing.pack_documents(none, tokenizer_file("word_bpe_49k.json"), end_id=1).count() == 0


def test_token_counts_of_every_prefix(docs):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = {r[0]: r[1] or "" for r in rows()}
    for r in token_counts.count_prefix_tokens(docs, tokenizer_file("byte_bpe_50k.json"), budget=20).collect():
        text = texts[r.doc_id]
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids))
        for k in {*range(min(len(text), 40) + 1), len(text) // 2}:
            assert token_counts.tokens_at(r.steps, k) == len(tokenizer.encode(text[:k], add_special_tokens=False).ids)
        assert token_counts.tokens_at(r.steps, r.chars_within_budget) <= 20


def test_prefix_counts_of_odd_texts_take_one_pass():
    counter = token_counts.prefix_counter(tokenizer_file("byte_bpe_50k.json"))
    bits = [" ", "\n", "\u3000", "it's", "<|endoftext|>", "<|endof", "é", "7", "a", "\t"]
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(1, 9)))
        want = [len(counter.tokenizer.encode(text[:k], add_special_tokens=False).ids) for k in range(1, len(text) + 1)]
        assert counter.of_text(text) == want, text
    for text in (" " * 200_000, "x" * 50_000 + "<|endoftext|>" + "y" * 50_000, "<|endoftext|>" * 10_000):
        start = time.perf_counter()
        assert counter.of_text(text)[-1] == len(counter.tokenizer.encode(text, add_special_tokens=False).ids)
        assert time.perf_counter() - start < 20


def test_counts_of_all_prefixes_are_stored(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    folder = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
    before = set(glob.glob(f"{folder}/**/prefix-token-counts*", recursive=True))
    got = {r.doc_id: r.n_tokens for r in queries.document_token_counts(spark, str(tmp_path)).collect()}
    (stored,) = set(glob.glob(f"{folder}/**/prefix-token-counts*", recursive=True)) - before
    assert {r.doc_id: token_counts.tokens_at(r.steps, len(r.steps)) for r in spark.read.parquet(stored).collect()} == got


def test_personal_data_equals_plain_patterns():
    rng = random.Random(5)  # invented contact details, broken ones among them
    bits = ["a.b@c.de", "@", "x@y", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+49 (30) 123-4567", "+1", "5.6", " ", ",", "é", "7", "-", "b@b.b@c.d"]
    patterns = {
        0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 1: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        2: r"[0-9]([ -]?[0-9])+", 3: r"\+[0-9][ ().0-9-]+[0-9]",
    }
    for _ in range(3000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(0, 12)))
        want = []
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                fits = {1: lambda: all(int(p) <= 255 for p in m[0].split(".")), 2: lambda: 12 <= len(digits) <= 19 and private_data.passes_luhn(digits), 3: lambda: 9 <= len(digits) <= 15}
                if fits.get(kind, lambda: True)():
                    want.append((m.start(), kind, m.end()))
        assert [s for s in private_data.find_spans(text) if s[1] < 4] == sorted(want), text


def test_personal_data_is_masked(spark):
    made_up = [(1, "mail a@b.org, IBAN: GB82 WEST 1234 5698 7654 32, see https://b.org/x.", 0), (2, None, 0), (3, "clean", 0)]
    out = {r.doc_id: r for r in private_data.mask_private_data(spark.createDataFrame(made_up, "doc_id long, text string, n_chars long")).collect()}
    assert out[1].text == "mail [email], IBAN: [account], see https://b.org/x." and out[1].n_chars == len(out[1].text)
    assert out[2].text is None and out[3].text == "clean"


def test_cards_beside_other_digits_are_masked():
    # Published test card numbers with made-up dates and codes.
    for text, want in {
        "4111 1111 1111 1111 12/26": "[card_in_digits] 12/26",
        "4111111111111111 123": "[card_in_digits] 123",
        "no. 7 4111-1111-1111-1111, paid": "no. 7 [card_in_digits], paid",
        "41111111111111112": "41111111111111112",
    }.items():
        assert private_data.mask(text) == want
    rng = random.Random(8)
    for _ in range(2000):
        text = "".join(str(rng.randrange(10 ** rng.randint(1, 7))) + rng.choice(" -") for _ in range(rng.randint(3, 9))) + "x"
        left = private_data.mask(text)
        groups = [m.span() for m in re.finditer("[0-9]+", left)]
        for k, (start, _) in enumerate(groups):
            for _, end in groups[k:]:
                digits = re.sub("[ -]", "", left[start:end])
                assert not (digits.isdigit() and 12 <= len(digits) <= 19 and private_data.passes_luhn(digits)), text


def test_near_duplicates_link_like_all_pairs(docs, none):
    prints = {r[0]: near_duplicates.simhash((r[1] or "").encode(), 2) for r in rows()}
    keys = list(prints)
    root = {k: k for k in keys}

    def top(k):
        return k if root[k] == k else top(root[k])

    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= 12:
                root[top(a)] = top(b)
    groups = collections.defaultdict(list)
    for k in keys:
        groups[top(k)].append(k)
    want = {k: min((x for x in g if x is not None), default=None) for g in groups.values() for k in g}
    got = near_duplicates.near_duplicate_groups(docs, width=2, distance=12).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {k: (format(prints[k], "016x"), want[k]) for k in keys}
    assert len(got) == len(keys) and near_duplicates.near_duplicate_groups(none).count() == 0


def test_full_buckets_are_split_without_losing_links(spark):
    rng = np.random.default_rng(2)
    prints = np.unique(np.uint64(12345) ^ (np.uint64(1) << rng.integers(0, 64, 400).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 400).astype(np.uint64)))
    table = spark.createDataFrame([(int(v),) for v in prints.view(np.int64)], "fp long")
    edges = near_duplicates.links(table, distance=4, block=20)
    assert near_duplicates.connected(edges).select("root").distinct().count() == 1


def test_rows_without_id_are_filtered_like_others(spark, tmp_path):
    a, b, passage = (" ".join(f"{c}{k}" for k in range(n)) for c, n in (("a", 3000), ("b", 3000), ("w", 12)))
    made_up = [(None, a), (None, a), (None, a + " x"), (None, b), (7, b), (7, a + " y"), (9, b), (None, passage), (None, "other words")]
    docs = spark.createDataFrame(made_up, "doc_id long, text string")
    kept = sorted(((r.doc_id, r.text) for r in near_duplicates.one_of_each_group(docs).collect()), key=str)
    assert kept == sorted([(7, a + " y"), (7, b), (None, passage), (None, "other words")], key=str)
    alone = near_duplicates.one_of_each_group(docs.where("doc_id is null")).collect()
    assert len(alone) == 4 and all(r.doc_id is None for r in alone)
    spark.createDataFrame([("i", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns and clean.count() == len(made_up) - 1 and clean.where(F.col("text") == passage).count() == 0


@pytest.mark.parametrize("segment_words", [50, 1_000_000])
def test_passages_equal_a_scan_of_all_windows(spark, docs, segment_words):
    texts = {r[0]: (r[1] or "").lower() for r in rows()}
    plain = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t)
    items = [("a", texts[4][5:90]), ("b", "x"), ("c", ""), ("d", None), ("e", texts[1]), ("a2", "word word word word word")]
    index = decontamination.build_index(docs, segment_words)
    found = decontamination.find_passages(index, spark.createDataFrame(items, "item_id string, text string"), width=4)
    covered = decontamination.words_covered(decontamination.exact_matches())
    for r in found.select("doc_id", "n_words", "matches", covered.alias("n_hit")).collect():
        words, hit, names = plain(texts[r.doc_id]), set(), set()
        for name, text in items:
            wanted = plain((text or "").lower())
            n = min(4, len(wanted))
            windows = {tuple(wanted[k : k + n]) for k in range(len(wanted) - n + 1)} if n else set()
            for k in range(len(words) - n + 1) if n else ():
                if tuple(words[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    names.add(name)
        assert (r.n_words, r.n_hit, {m.item_id for m in r.matches}) == (len(words), len(hit), names)


def test_near_passages_allow_shifted_words(spark):
    docs = spark.createDataFrame([(1, "one two extra three four"), (2, "one four three two")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "one two three four")], "item_id string, text string")
    found = decontamination.find_passages(decontamination.build_index(docs), items, width=4, slack=1)
    assert {r.doc_id: [m.exact for m in r.matches] for r in found.collect()} == {1: [False], 2: []}


def test_fingerprints_add_up():
    parts = document_hashes.passages(b"first line\nsecond line is here\nthird\n")
    assert b"".join(parts) == b"first line\nsecond line is here\nthird\n"
    total = document_hashes.fingerprint(b"".join(parts))
    more = document_hashes.insert(total, b"new")
    assert (more != total).any() and (document_hashes.delete(more, b"new") == total).all()
    summed = sum(document_hashes.passage_vectors([p])[0].astype(np.uint32) for p in reversed(parts))
    assert (summed == total).all()


def test_fingerprints_of_many_equal_lines_stay_comparable():
    lines = b"the same line\n" * 40_000
    changed = lines[: len(lines) * 3 // 4] + b"".join(b"%d\n" % k for k in range(10_000))
    assert document_hashes.likeness(document_hashes.fingerprint(lines), document_hashes.fingerprint(changed)) > 0.9


def test_fingerprints_follow_document_order(docs, none):
    ordered = sorted(((r[0], r[1] or "") for r in rows()), key=lambda r: -1 if r[0] is None else r[0])
    got = {r.doc_id: r for r in document_hashes.fingerprint_with_edits(docs).collect()}
    for k, (key, text) in enumerate(ordered):
        other = document_hashes.edited(text, ordered[(k + 1) % len(ordered)][1])
        assert got[key].edited_fingerprint == document_hashes.fingerprint(other.encode()).tobytes().hex()
        assert got[key].n_chars == len(text)
    assert len(got) == len(ordered) and document_hashes.fingerprint_with_edits(none).count() == 0


def test_toxicity_is_learnt(spark):
    texts = invented(600)  # "blorg" and "snarf" are made-up insults
    frame = pd.DataFrame({"text": [t + (" you blorg" if k % 6 == 0 else " snarf" if k % 6 == 1 else "") for k, t in enumerate(texts)], "label": [int(k % 6 < 2) for k in range(600)], "weight": 1.0})
    net = toxicity.train(frame[:450])
    right = (net.score(pa.array(frame["text"][450:])) >= 0.5) == (frame["label"][450:] == 1)
    assert right.mean() > 0.95 and toxicity.train(frame[frame["label"] == 1]) is None
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "a b " * 50_000)], "doc_id long, text string")
    assert all(0 <= r.toxicity <= 1 for r in toxicity.with_toxicity(odd, net).collect())
    assert {r.toxicity for r in toxicity.with_toxicity(odd, None).collect()} == {0.0}


def test_neighbouring_texts_do_not_change_a_score():
    texts = invented(200) + ["", "x", "blorg"]
    frame = pd.DataFrame({"text": [t + " blorg" * (k % 4 == 0) for k, t in enumerate(texts)], "label": [int(k % 4 == 0) for k in range(203)], "weight": 1.0})
    net = toxicity.train(frame)
    buckets, _, at = toxicity.hashed_words(pa.array(texts))
    alone = np.concatenate([net.pooled(buckets[a:b], np.array([0, b - a])) for a, b in zip(at, at[1:])])
    for stretch in (1, 2, 3, 7, 100, 10_000_000):
        assert np.allclose(net.pooled(buckets, at, stretch), alone, atol=1e-5)
    # Plain sliding windows over a text and the empty places after it.
    for k in (0, 5, 200, 202):
        vectors = np.concatenate([net.embeddings[net.slots[buckets[at[k] : at[k + 1]]]], np.zeros((3, toxicity.DIMENSIONS))])
        want = []
        for w in toxicity.WIDTHS:
            windows = [sum(vectors[i + j] @ net.filters[w][j] for j in range(w)) + net.biases[w] for i in range(at[k + 1] - at[k] + 1)]
            want += np.maximum(np.max(windows, axis=0), 0).tolist()
        assert np.allclose(alone[k], want, atol=1e-5)


def test_samples_are_full_and_bounded(spark):
    docs = spark.createDataFrame([(k, "long " * 60_000 if k == 3 else "short text") for k in range(3000)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 100 == 3)) for k in range(3000)], "doc_id long, toxic int")
    learn = ~labelled.held_out("doc_id", folds=5, fold=0)
    known = {r.doc_id: r.toxic for r in labels.where(learn).collect()}
    sample = labelled.labelled_texts(docs, labels, "toxic", learn).toPandas()
    ones = sum(known.values())
    assert sample["label"].value_counts().to_dict() == {0: len(known) - ones, 1: ones}
    assert (sample["text"].str.len().max() == 300_000) == (3 in known)
    assert sample["text"].str.len().sum() == sum(300_000 if k == 3 else 10 for k in known)
    assert sample.groupby("label")["tuning"].nunique().to_dict() == {0: 2, 1: 2} and 0.15 < sample["tuning"].mean() < 0.25
    bundles = labelled.bundles_of(labelled.labelled_texts(docs, labels, "toxic", learn), toxicity.hashed_words)
    counts = labelled.from_bundles(bundles, lambda labels, *_: {"n": np.array([len(labels)])}, "n long").collect()
    assert sum(r.n for r in counts) == len(known)


def test_models_learn_from_all_labelled_texts_on_all_workers(spark, monkeypatch):
    monkeypatch.setattr(labelled, "BUNDLE_DOCUMENTS", 100)
    # Texts and labels are made up for the test.
    texts = [t if k % 3 else t.upper().replace(" ", "!! ") + " vile" for k, t in enumerate(invented(600))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0), int(k % 3 > 0)) for k in range(600)], "doc_id long, toxic int, quality int")
    learn = F.col("doc_id") < 450
    for model, label in ((toxicity, "toxic"), (line_quality, "quality")):
        found = [model.train_on(docs.repartition(n), labels, learn) for n in (1, 5)]
        scores = [m.score(pa.array(texts[450:])) for m in found]
        want = np.array([(k % 3 == 0) == (label == "toxic") for k in range(450, 600)])
        assert ((scores[0] >= 0.5) == want).mean() > 0.95 and (scores[0] == scores[1]).all()
        assert model.train_on(docs, labels.where(f"{label} = 1"), learn) is None


def test_a_large_model_takes_little_memory_between_rounds(spark):
    n = 300_000
    net = toxicity.first_network(np.arange(n), np.ones((2, n), np.int64), np.array([n, n]))
    bundles = spark.createDataFrame([([[1], [0]],), ([[3], [0]],)], "measures array<array<int>>")
    tracemalloc.start()
    after = labelled.next_model(bundles, net, lambda net, a, b: net.with_numbers(net.numbers() + np.float32(a[0])))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(after.numbers(), net.numbers() + 2, atol=1e-5)
    assert most < 3 * net.numbers().nbytes


def test_quality_is_learnt_from_lines():
    good = invented(300)
    frame = pd.DataFrame({"text": [t if k % 3 else t.upper().replace(" ", "!! ") for k, t in enumerate(good)], "label": [int(k % 3 > 0) for k in range(300)], "weight": 1.0})
    field = line_quality.train(frame[:200])
    right = (field.score(pa.array(frame["text"][200:])) >= 0.5) == (frame["label"][200:] == 1)
    assert right.mean() > 0.95 and np.isfinite(field.score(pa.array(["", "\n\n", "x"]))).all()


def test_line_chances_equal_a_sum_over_all_labellings():
    evidence, moves = np.array([0.3, -1.0, 2.0, 0.5]), np.array([[0.4, -0.2], [0.1, 0.7]])
    total, good = 0.0, np.zeros(4)
    for labels in np.ndindex(2, 2, 2, 2):
        weight = np.exp(evidence @ labels + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
        total, good = total + weight, good + weight * np.array(labels)
    forward, backward = line_quality.messages(evidence, moves, np.array([0, 4]))
    assert np.allclose(1 / (1 + np.exp(-(forward + backward))), good / total)


def test_page_language_fuses_evidence(spark):
    english, french = ["the house and the garden of the king"] * 20, ["le jardin et la maison de la reine"] * 20
    model = page_language.TextLanguage(english + french, ["en"] * 20 + ["fr"] * 20)
    pages = [(k, f"http://a.site.fr/{k}", f'<html lang="fr"><p>{french[0]}</p></html>') for k in range(9)]
    pages += [(k, f"http://b.site.com/{k}", f'<html lang="en"><p>{english[0]}</p></html>') for k in range(20, 29)]
    pages += [(50, "http://a.site.fr/x", '<html lang="fr"></html>'), (51, None, None), (52, "http://b.site.com/y", "")]
    got = {r.page_id: r.language for r in page_language.page_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), model).collect()}
    assert len(got) == len(pages) and got[3] == "fr" and got[21] == "en" and got[50] == "fr" and got[52] == "en"


def test_language_is_declared_anywhere_in_the_markup():
    assert page_language.read_page("<!-- <html lang='de'> " + "licence " * 1000 + '--><html lang="fr">x</html>')[0] == "fr"
    assert page_language.read_page("<html><script>'<html lang=en>'</script>x</html>")[0] == ""


def test_odd_markup_is_read_in_one_pass():
    assert page_language.read_page("a<!-- x --> <SCRIPT >no</script >b<nav>c<b>d</b>") == ("", "a   b c d ")
    for page in ("<" * 1_000_000, "<!--" * 250_000, "<script>" * 100_000 + ">", "<html " * 150_000, "<nav></nav>" * 90_000, "<html lang" * 90_000):
        start = time.perf_counter()
        page_language.read_page(page)
        assert time.perf_counter() - start < 10


def test_copies_of_a_text_train_the_language_model_once(spark):
    texts = [(t * 3, "en" if k % 2 else "fr") for k, t in enumerate(invented(20))]
    once, often = (spark.createDataFrame(texts + texts[:1] * n, "text string, lang string") for n in (0, 500))
    assert (page_language.train_text_model(often).logs == page_language.train_text_model(once).logs).all()
