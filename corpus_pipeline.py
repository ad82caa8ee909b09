"""Turns a folder of stored tables into packed training sequences.

Toxic documents go, one of each group of near duplicates stays, documents that
hold benchmark passages go, personal data is masked, and the rest is packed.
Each stage works on everything the one before kept and is stored before the next.

Documents need doc_id and text. A null text counts as empty and stays null; rows
without doc_id and repeated rows are judged like all others; further columns,
whatever their names, are passed on unchanged until the last stage. An empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areawatch.llm import decontamination, labelled, near_duplicates, packing, private_data, toxicity
from areawatch.llm.tables import documents, free_name, row_key, store, tokenizer_file
from areawatch.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity is below 0.5, by a network trained on the labelled ones."""
    learn = ~labelled.held_out("doc_id", folds=5, fold=0)
    net = toxicity.train_on(docs, read_table(spark, sf_dir, "labels"), learn)
    score = free_name(docs, "toxicity_score")
    return toxicity.with_toxicity(docs, net, score).where(F.col(score) < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return near_duplicates.one_of_each_group(docs, width=4, distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without ten consecutive words of a benchmark item."""
    index = decontamination.build_index(docs.select(row_key().alias("doc_id"), "text"))
    found = decontamination.find_passages(index, read_table(spark, sf_dir, "benchmark"), width=10)
    key = free_name(docs, "hit_key")
    hit = found.where(F.size("matches") > 0).select(F.col("doc_id").alias(key)).distinct()
    return docs.join(hit, row_key() == F.col(key), "left_anti")


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind in brackets."""
    return private_data.mask_private_data(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts' tokens into sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the document table in ``sf_dir``; returns the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
