"""All stages of the document pipeline on one small table; texts, insults and contact details are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from areawatch.llm.tables import tokenizer_file

SCHEMA = "doc_id long, text string, row_key string, toxicity_score string, hit_key string, part int, source string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeiorst") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Plain documents, toxic ones, copies, near copies, a benchmark passage, personal data, nulls and clashing columns."""
    rng, folder = random.Random(5), str(tmp_path_factory.mktemp("tables"))
    passage = prose(rng, 30)
    texts = {k: prose(rng, 200) for k in range(400)}
    texts |= {k: f"{texts[k]} you blorg snarf" for k in range(0, 400, 4)}
    texts |= {1001: texts[1], 1002: texts[1], 1003: texts[2] + " end", 1004: f"{prose(rng, 80)} {passage} {prose(rng, 80)}"}
    texts |= {1005: f"{prose(rng, 60)} write to some.one@mail.example now", 1006: None, 1007: ""}
    rows = [(k, t, "own", "kept", "here", k, None) for k, t in texts.items()] + [(None, prose(rng, 50), None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(k, int(k % 4 == 0)) for k in range(400)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts


def test_each_stage_does_its_part(spark, tables):
    folder, texts = tables
    docs = corpus_pipeline.documents(spark, folder)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.store(stage(spark, docs, folder), "stage-test")
        assert docs.columns == columns
        kept[name] = {r.doc_id: r for r in docs.collect()}
    toxic = {k for k in range(0, 400, 4)}
    left = set(kept["toxicity"])
    assert len(left & toxic) <= 2 and len(left - toxic) >= len(texts) + 1 - len(toxic) - 2
    copies = left - set(kept["near duplicates"])
    assert copies == {1001, 1002, 1003, 1007} and {1, 2, 1006, None} <= set(kept["near duplicates"])
    assert set(kept["near duplicates"]) - set(kept["benchmark decontamination"]) == {1004}
    last = kept["personal data"]
    assert set(last) == set(kept["benchmark decontamination"]) and "[email]" in last[1005].text and "@" not in last[1005].text
    assert last[1].text == texts[1] and last[1006].text is None
    assert all((r.row_key, r.toxicity_score, r.hit_key, r.part) == ("own", "kept", "here", k) for k, r in last.items() if k is not None)


def test_the_whole_run_packs_what_is_kept(spark, tables):
    folder, texts = tables
    tokenizer, found = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), {}
    for r in corpus_pipeline.run(spark, folder).collect():
        found.setdefault(r.doc_id, []).append(r)
    assert 1 in found and 1001 not in found and 1004 not in found
    ids = [i for r in sorted(found[1], key=lambda r: r.start) for i in np.frombuffer(r.ids, "<u4").tolist()]
    assert ids == [*tokenizer.encode(texts[1], add_special_tokens=False).ids, 1]


def test_empty_tables_run_through(spark, tables, tmp_path):
    folder, _ = tables
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").where(F.lit(False)).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
