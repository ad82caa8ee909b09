"""The operators applied to a folder of stored tables, with production parameters.

Each function takes (spark, tables_dir) and works on every row and whole texts.
Texts, ids and spans are given as counts and digests, so results stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areawatch.llm import (
    conversation_trie,
    decontamination,
    document_hashes,
    grammar_ids,
    labelled,
    line_quality,
    near_duplicates,
    packing,
    page_language,
    piece_merges,
    private_data,
    token_alignment,
    token_counts,
    toxicity,
)
from areawatch.llm.tables import documents, store, tokenizer_file
from areawatch.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item, and how many words that concerns.

    ``n_near`` also counts items whose words stand up to one place off.
    """
    index = decontamination.build_index(documents(spark, tables_dir))
    found = decontamination.find_passages(index, read_table(spark, tables_dir, "benchmark"), width=10, slack=1)
    exact = decontamination.exact_matches()
    names = F.array_sort(F.array_distinct(F.transform(exact, lambda m: m["item_id"])))
    near = F.array_distinct(F.transform("matches", lambda m: m["item_id"]))
    return found.select(
        "doc_id",
        "n_words",
        decontamination.words_covered(exact).alias("n_hit"),
        F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.size(exact) > 0).alias("contaminated"),
        F.size(near).cast("long").alias("n_near"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of whole texts, and how much of each fits into 1024 tokens.

    The counts of all prefixes are stored with them, for questions about other budgets.
    """
    counted = token_counts.count_prefix_tokens(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), budget=1024)
    counts = store(counted, "prefix-token-counts")
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"), "chars_within_budget")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, and where it stands."""
    found = private_data.find_private_data(documents(spark, tables_dir))
    base = F.filter("spans", lambda s: s["kind"].isin(*private_data.BASE_KINDS))
    return found.select(
        "doc_id",
        *(private_data.spans_of("spans", k).alias(f"n_{k}") for k in private_data.BASE_KINDS),
        F.sha2(private_data.span_list(base), 256).alias("base_sha256"),
        private_data.span_list("spans").alias("spans"),
    )


def near_duplicates_by_simhash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's 64-bit fingerprint of four-word runs and its group of near duplicates."""
    return near_duplicates.near_duplicate_groups(documents(spark, tables_dir), width=4, distance=4)


def token_id_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all token ids to compressed shards, read them back and give each document's place and check sum."""
    blocks = grammar_ids.write_id_shards(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return grammar_ids.read_id_shards(blocks).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def passage_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike it is to that and to the next one."""
    return document_hashes.fingerprint_with_edits(documents(spark, tables_dir))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document by a network that learnt from four fifths of the labelled ids."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    kept = labelled.held_out("doc_id", folds=5, fold=0)
    net = toxicity.train_on(docs, read_table(spark, tables_dir, "labels"), ~kept)
    scored = toxicity.with_toxicity(docs, net, "score")
    return scored.select("doc_id", kept.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document by a line model that learnt from two thirds of the labelled ids."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    kept = labelled.held_out("doc_id", folds=3, fold=1)
    field = line_quality.train_on(docs, read_table(spark, tables_dir, "labels"), ~kept)
    scored = line_quality.with_quality(docs, field, "score")
    return scored.select("doc_id", kept.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, with the text model learnt from documents of known language."""
    model = page_language.train_text_model(documents(spark, tables_dir))
    return page_language.page_languages(read_table(spark, tables_dir, "pages"), model)


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of every text by the 32k piece vocabulary, and the text they decode to, as digests."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = piece_merges.decode_ids(piece_merges.encode_texts(documents(spark, tables_dir), model), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def trie_of_conversations(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Every shared beginning of the conversations, what sharing it saves, and who ends there as a digest."""
    paths = store(conversation_trie.conversation_paths(turns, conv_ids), "conversation-paths")
    nodes = conversation_trie.build_trie(paths).join(conversation_trie.digests_of_ends(paths), "node", "left")
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", *conversation_trie.COUNTS,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in each document, and how usual these links are in all of them."""
    aligned = token_alignment.align_tokens(
        documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    scored = token_alignment.link_scores(store(aligned.withColumn("groups", digest), "aligned-tokens"))
    return scored.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"), "n_lone")
