"""The corpus operators over an input folder; each function takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import (
    collocations,
    decontamination,
    filter_audit,
    jaccard_join,
    line_dedup,
    packing,
    page_text,
    piece_tokens,
    quality_classifier,
    quality_rules,
    sharding,
    substring_dedup,
    toxicity,
)
from reelhouse.llm.columns import text_or_empty


QUALITY_LIMIT = 0.7
TOXIC_LIMIT = 0.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeat an earlier document's passages, and a digest of the rest."""
    kept = substring_dedup.drop_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its language's and source's usual range of simple text measures."""
    return quality_rules.judge_documents(_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, its three-line passages that stand earlier in the corpus removed."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))


def packed_documents(docs: DataFrame) -> DataFrame:
    """Where each document's tokens go in training sequences of 2048 ids, with a checksum of them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, tokenizer, length=2048)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), length=2048)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into as few training sequences as can be."""
    return packed_documents(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of equal row counts, each a compact region of language, source and length."""
    text = text_or_empty(F.col("text"))
    docs = _table(spark, folder, "documents").select(
        "doc_id", "lang", "source", "n_chars",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    sharded = sharding.hilbert_shards(docs, "doc_id", ["lang", "source", "n_chars"], shards=8)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id it reaches over near-duplicate links."""
    return jaccard_join.near_duplicate_groups(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold the question and answer of a benchmark item, with the item."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page's main text, without what its site repeats around it."""
    texts = page_text.extract_page_text(_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id's digits; one fold is held out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, by a grammar learned outside the held-out fold."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    grammar = toxicity.learn_grammar(docs, _table(spark, folder, "labels"), _fold(5) != 0)
    scored = docs.select("doc_id", toxicity.toxicity_score(grammar)("text").alias("score"))
    return scored.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= TOXIC_LIMIT).cast("int").alias("predicted"))


def quality_network(docs: DataFrame, labels: DataFrame) -> quality_classifier.ByteNetwork:
    """The quality network, trained outside its held-out fold."""
    return quality_classifier.train_quality_network(docs, labels, _fold(4) != 2)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality, by a network trained outside the held-out fold."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    network = quality_network(docs, _table(spark, folder, "labels"))
    scored = docs.select("doc_id", quality_classifier.quality_score(network)("text").alias("score"))
    return scored.select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score",
        (F.col("score") >= QUALITY_LIMIT).cast("int").alias("predicted"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five corpus filters remove per language, alone and in every order, and what good text that costs."""
    return filter_audit.audit_fixed_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def bound_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 most closely bound phrases of two and three words."""
    return collocations.collocations(_table(spark, folder, "documents"))


def piece_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of SentencePiece ids, with digests of the ids and of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokens = piece_tokens.encode_texts(_table(spark, folder, "documents"), model, decoded=True)
    listed = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.encode(listed, "UTF-8"), 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))
