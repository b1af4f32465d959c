"""Blocks of documents that one task can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """The size of all texts together, in bytes of UTF-8."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def into_blocks(docs: DataFrame, blocks: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(block, doc_id, text) of every document, dealt evenly over ``blocks`` blocks by its id."""
    ids = F.col(key).cast("long")
    return docs.select(
        F.pmod(F.xxhash64(ids), F.lit(blocks)).cast("int").alias("block"),
        ids.alias("doc_id"), F.encode(F.col(text), "UTF-8").alias("text"))


def text_portions(ids: list, texts: list[bytes | None], size: int):
    """(ids, texts) in runs of about ``size`` bytes of text, so that a task's arrays stay small."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or b"")
        if held >= size or i == len(texts) - 1:
            yield ids[start:i + 1], texts[start:i + 1]
            start, held = i + 1, 0
