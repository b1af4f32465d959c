"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and works on all documents that the one before it kept. All but
the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import decontamination, jaccard_join, line_dedup, quality_classifier, queries
from reelhouse.session import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    network = queries.quality_network(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality_classifier.quality_score(network)("text") >= queries.QUALITY_LIMIT)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of three lines and more that stand earlier, and drop texts with nothing else."""
    cut = line_dedup.drop_repeated_lines(docs, keep_emptied=False)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaked_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and place it in training sequences."""
    return queries.packed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written to shared storage and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
